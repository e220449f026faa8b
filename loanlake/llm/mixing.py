"""Mixing sources to target weights by entropy balancing, in DataFrame functions only.

Each source has a target number of words.  Of all document rates that meet the
targets, the mix takes those nearest to one copy of everything (least relative
entropy): a document's rate is exp(tilt * size), capped, with one tilt per
source.  The tilts solve a convex problem, found by Newton steps over a table
of distinct sizes.  Rates are then rounded into whole copies: a hash decides
each document and a cut per source keeps the sum under its target.  What is
then missing is topped up from documents small enough to fit, first many by
hash and at last one at a time, the best fit first.

All sums that decide anything are of whole numbers, so reruns agree whatever
the order of rows.  The hash of a row's content stands for it, so equal rows
are treated alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.llm.shared import row_key, unused_name
from loanlake.sources.lake import stored

#: Newton steps at most, and the share of a target at which they stop.
STEPS, CLOSE = 40, 1e-4
#: Cuts tried per unit of rate; passes that top up by hash; documents then added one by one.
CUTS, TOP_UPS, FILLERS = 2048, 3, 3
#: Sums of rates are kept as whole numbers in this unit.
UNIT = 1 << 16
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int], total: float, most: int) -> DataFrame:
    """(source, source_size, target) from rows of source and size.

    Sources in code-point order, null last, take the weights in turn and share
    `total` times all words.  No target exceeds `most` times its source's
    words; what is over goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    # One row per source: these windows do not grow with the documents.
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    sources = sources.withColumn("weight", F.element_at(F.lit(list(weights)), (turn - 1) % len(weights) + 1))
    cap = F.col("source_size") * most
    ranked = Window.orderBy(cap / F.col("weight"), F.asc_nulls_last("source"))
    after, everything = ranked.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    before = F.coalesce(F.sum(cap).over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(everything) * total - before) / F.sum("weight").over(after)
    # Sources fill up in this order; the first one that does not sets the level of the rest.
    levels = sources.withColumns({"rank": F.row_number().over(ranked), "level": level})
    open_level = F.when(F.col("level") * F.col("weight") < cap, F.struct("rank", "level"))
    final = F.min(open_level).over(everything)["level"]
    return levels.withColumn("target", F.coalesce(F.least(cap.cast("double"), F.col("weight") * final), cap.cast("double"))).select(
        "source", "source_size", "target")


def _rate(size: Column, tilt: Column, scale: Column, most: int) -> Column:
    return F.when(size == 0, 1.0).when(tilt.isNull(), float(most)).otherwise(F.least(F.lit(float(most)), F.exp(tilt * size / scale)))


def _tilts(rows: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """Add scale and tilt to the sources; a null tilt takes `most` copies of everything.

    Each source's distinct sizes are gathered beside it, so that all its Newton
    steps are taken in one expression instead of a Spark job for each.
    """
    sizes = rows.groupBy("source", "size").agg(F.sum("words").alias("words")).groupBy(F.col("source").alias("of")).agg(
        F.greatest(F.max("size").cast("double"), F.lit(1.0)).alias("scale"), F.collect_list(F.struct("size", "words")).alias("sizes"))
    target, scale = F.col("target"), F.col("scale")
    full = target >= F.col("source_size") * most

    def sums(tilt: Column) -> Column:
        def add(total: Column, row: Column) -> Column:
            rate = _rate(row["size"], tilt, scale, most)
            taken = row["words"] * rate
            slope = F.when(rate < most, taken * row["size"] / scale).otherwise(0.0)
            return F.struct((total["taken"] + (taken * UNIT).cast("long")).alias("taken"), (total["slope"] + (slope * UNIT).cast("long")).alias("slope"))

        return F.aggregate("sizes", F.struct(F.lit(0).cast("long").alias("taken"), F.lit(0).cast("long").alias("slope")), add)

    def moved(state: Column, total: Column) -> Column:
        tilt, over = state["tilt"], total["taken"] / UNIT - target
        low, high = F.when(over < 0, tilt).otherwise(state["low"]), F.when(over > 0, tilt).otherwise(state["high"])
        newton = tilt - over / F.nullif(total["slope"] / UNIT, F.lit(0.0))
        # A step outside the known bracket is halved back into it.
        step = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        near = F.abs(over) <= target * CLOSE
        return F.struct(F.when(near, tilt).otherwise(step).alias("tilt"), low.alias("low"), high.alias("high"), near.alias("done"))

    def next_state(state: Column, _: Column) -> Column:
        # transform() names the sums, which are used several times and worked out once.
        return F.when(state["done"], state).otherwise(F.transform(F.array(sums(state["tilt"])), lambda total: moved(state, total))[0])

    start = F.struct(F.when(~full, 0.0).alias("tilt"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), full.alias("done"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, next_state, lambda state: state["tilt"])
    return sources.join(sizes, F.col("source").eqNullSafe(F.col("of"))).select("source", "source_size", "target", "scale", found.alias("tilt"))


def _copies(size: Column, key: Column, source: Column, most: int) -> Column:
    """Whole copies of a document from its rate and its source's cut, top-ups and fillers."""
    rate = _rate(size, source["tilt"], source["scale"], most)
    rounded = F.least(F.lit(most), F.floor(rate) + (_place(rate, key) < source["cut"]).cast("long"))

    def top_up(copies: Column, turn: Column) -> Column:
        return copies + ((copies < most) & (size <= turn["limit"]) & (_turn_place(key, turn["turn"]) < turn["cut"])).cast("long")

    topped = F.aggregate(source["top_ups"], rounded.cast("long"), top_up)
    return topped + F.size(F.filter(source["fillers"], lambda filler: filler == key))


def _turn_place(key: Column, turn: Column) -> Column:
    """A document's place among the bins of one top-up, anew for each turn."""
    return F.pmod(F.xxhash64(key, turn), F.lit(CUTS))


def _place(rate: Column, key: Column) -> Column:
    """Where a document stands in the order in which its source rounds rates up."""
    draw = F.pmod(key, F.lit(1 << 40)) / float(1 << 40)
    return F.floor((draw - (rate - F.floor(rate))) * CUTS)


def mixing_plan(sizes: DataFrame, weights: Sequence[int], total: float, most: int) -> DataFrame:
    """One row per source with everything that decides its documents' copies.

    Takes rows (source, key, size), one per document.
    """
    rows = stored(sizes.groupBy("source", "key", "size").agg((F.count("*") * F.col("size")).alias("words")), "sizes")
    plan = stored(_tilts(rows, source_targets(rows, weights, total, most), most), "plan")
    each = Window.partitionBy("plan")
    up_to = each.orderBy("place")
    # Rows carry their source's plan and are summed up by it, so that it comes out of the sums without another join.
    rate = _rate(F.col("size"), F.col("plan.tilt"), F.col("plan.scale"), most)
    up = F.when(F.floor(rate) < most, F.col("words")).otherwise(0)
    # At most 2 * CUTS bins per source.
    bins = _planned(rows, plan).groupBy("plan", _place(rate, F.col("key")).alias("place")).agg(F.sum(F.col("words") * F.floor(rate)).alias("whole"), F.sum(up).alias("up"))
    bins = bins.withColumn("taken", F.sum("whole").over(each) + F.sum("up").over(up_to))
    cut = F.max(F.when(F.col("taken") <= F.col("plan.target"), F.struct((F.col("place") + 1).alias("cut"), "taken")))
    plan = bins.groupBy("plan").agg(cut.alias("found"), F.sum("whole").alias("whole")).select(
        "plan.*", F.coalesce("found.cut", F.lit(-CUTS)).alias("cut"), F.coalesce("found.taken", "whole").alias("taken"),
        F.lit([]).cast("array<struct<turn:int,limit:long,cut:long>>").alias("top_ups"), F.lit([]).cast("array<long>").alias("fillers"))
    missing, size, words = F.col("plan.target") - F.col("plan.taken"), F.col("size"), F.col("words")
    for turn in range(TOP_UPS + FILLERS):
        plan = stored(plan, "plan")
        joined = _planned(rows, plan).withColumn("open", _copies(size, F.col("key"), F.col("plan"), most) < most)
        # What could be taken once more.
        fitting = F.when(F.col("open") & (words > 0) & (words <= missing), words)
        if turn < TOP_UPS:
            # Rows that repeat id and text are taken together, even where only one of them fits.
            bins = joined.groupBy("plan", _turn_place(F.col("key"), F.lit(turn)).alias("place")).agg(
                F.sum(fitting).alias("fitting"), F.sum(F.when(F.col("open") & (size <= F.floor(missing)), words).otherwise(0)).alias("words"))
            bins = bins.withColumns({"sum": F.sum("fitting").over(up_to), "added": F.sum("words").over(up_to)})
            found = F.max(F.when(F.col("fitting").isNotNull() & (F.col("sum") <= missing), F.struct((F.col("place") + 1).alias("cut"), "added")))
            more = bins.groupBy("plan").agg(found.alias("found"), F.count("fitting").alias("fits")).select("plan.*", F.col("found.added").alias("added"), F.when(
                F.col("fits") > 0, F.struct(F.lit(turn).alias("turn"), F.floor(missing).alias("limit"), F.coalesce("found.cut", F.lit(0)).alias("cut"))).alias("more"))
            column = "top_ups"
        else:
            last = joined.groupBy("plan", fitting.alias("added")).agg(F.max("key").alias("more"))
            more = last.groupBy("plan").agg(F.max(F.when(F.col("added").isNotNull(), F.struct("added", "more"))).alias("found")).select("plan.*", "found.*")
            column = "fillers"
        plan = more.withColumns({
            "taken": F.col("taken") + F.coalesce("added", F.lit(0)),
            column: F.when(F.col("more").isNull(), F.col(column)).otherwise(F.array_append(column, F.col("more")))}).drop("added", "more")
    return stored(plan.drop("taken"), "plan")


def _planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows (key, size, words) with their source's row of the plan as a struct."""
    plans = plan.select(F.struct(*plan.columns).alias("plan"))
    return rows.join(plans, F.col("source").eqNullSafe(F.col("plan.source"))).select("key", "size", "words", "plan")


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), total: float = 1.5, most: int = 2) -> DataFrame:
    """Add a struct column `mix` (size, source_size, target, copies, taken) to the documents.

    Takes doc_id, text and source; other columns stay, but one named mix is
    replaced.  A document's size is its number of words, 0 for a null text.  A
    null source is a source of its own.  Copies are whole and at most `most`.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    # Counted below the join, so that no text crosses it unless the caller keeps the text.
    docs = docs.withColumn("mix", F.struct(size.alias("size"), row_key("doc_id", "text").alias("key")))
    plan = mixing_plan(docs.select("source", "mix.key", "mix.size"), weights, total, most)
    plan = plan.select(F.struct(*plan.columns).alias("mix"))
    joined = docs.join(plan, docs["source"].eqNullSafe(plan["mix"]["source"]))
    own, its_source = docs["mix"], plan["mix"]
    copies = _copies(own["size"], own["key"], its_source, most)
    return joined.select(*[docs[name] for name in docs.columns if name != "mix"], F.struct(
        own["size"].alias("size"), its_source["source_size"].alias("source_size"), its_source["target"].alias("target"),
        copies.alias("copies"), (copies * own["size"]).alias("taken")).alias("mix"))


def repeat_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it, with its own columns."""
    own = unused_name(docs, "mix")  # a column of the documents that is called mix stays
    mixed = mixed_documents(docs.withColumnRenamed("mix", own), **settings)
    repeated = mixed.where("mix.copies > 0").withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int"))))
    return repeated.drop("mix").withColumnRenamed(own, "mix") if own != "mix" else repeated.drop("mix")
