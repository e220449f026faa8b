"""How customers borrow over time, and how one customer's data tells about others.

As in the loan book jobs, a customer's loans are first reduced to one row per
day and currency, so that the calendar bounds what one window has to hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import month_start
from ..functions.repayment import is_finite
from ..operators.skew import ROWS_PER_TASK
from ..schemas import FILE_MODIFIED, LOAN_PROCESS
from ..sources.lake import Lake, stored
from ..plans.bookmarks import bookmark_of
from ..plans.bronze import type_loan_lines
from ..plans.silver import silver_loans
from . import inputs
from .portfolio import contact_details
from .reports import latest_risk_per_customer


def borrowing_sessions(spark: SparkSession, tables_dir: str, pause: int = 30) -> DataFrame:
    """Bursts of borrowing: a customer's loans with at most ``pause`` days between one and the next, per currency."""
    daily = inputs.loans(spark, tables_dir).where("date is not null and customer_id is not null").groupBy(
        "customer_id", "date", "currency_type").agg(
        F.count(F.lit(1)).alias("loans"), F.sum(F.when(is_finite("loan_amount"), F.col("loan_amount"))).alias("amount"))
    in_time = Window.partitionBy("customer_id").orderBy("date")
    since = F.date_diff("date", F.lag("date").over(in_time))
    starts = daily.withColumn("since", since).withColumn("starts", F.col("since").isNull() | (F.col("since") > pause))
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    return starts.withColumns({
        "first_date": F.max(F.when(F.col("starts"), F.col("date"))).over(so_far),
        "pause_days": F.last(F.when(F.col("starts"), F.col("since")), ignorenulls=True).over(so_far),
    }).withColumn("last_date", F.max("date").over(Window.partitionBy("customer_id", "first_date"))).groupBy(
        "customer_id", "first_date", "last_date", "currency_type").agg(
        F.sum("loans").alias("loans"), F.sum("amount").alias("total_amount"), F.max("pause_days").alias("pause_days"))


def time_to_next_loan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated share of borrowers still waiting for their next loan after so many days.

    Waits without a next loan count among those at risk until the latest loan
    date of all customers, when they are lost from sight.
    """
    days = inputs.loans(spark, tables_dir).where("date is not null and customer_id is not null").select("customer_id", "date").distinct()
    days = stored(days, "loan-days")
    following = F.lead("date").over(Window.partitionBy("customer_id").orderBy("date"))
    until = F.coalesce("following", days.agg(F.max("date")).scalar())
    lengths = days.withColumn("following", following).groupBy(F.date_diff(until, F.col("date")).alias("days")).agg(
        F.count(F.lit(1)).alias("waits"), F.count("following").alias("ended"))
    # One row per number of days from here on: the calendar bounds them, so one task may hold all.
    as_long = Window.orderBy(F.desc("days"))
    at_risk = lengths.withColumn("at_risk", F.sum("waits").over(as_long)).where("ended > 0")
    still = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "ended", still.alias("still_waiting"))


# Size of the stored rate summaries: shares read from one are within 0.2% of the exact ones.
SUMMARY_SIZE = 4000
PARTS = 1000


def rate_summaries(loans: DataFrame) -> DataFrame:
    """One small mergeable summary (a quantile sketch) of the interest rates per loan date and currency."""
    return loans.where(F.col("date").isNotNull() & is_finite("interest_rate")).groupBy("date", "currency_type").agg(
        F.count(F.lit(1)).alias("loans"), F.kll_sketch_agg_double("interest_rate", SUMMARY_SIZE).alias("rates"))


def largest_rate_gap(summaries: DataFrame, first: tuple[dt.date, dt.date], second: tuple[dt.date, dt.date]) -> DataFrame:
    """How far the distribution of rates moved between two periods, per currency, from daily summaries alone."""
    in_period = [F.col("date").between(*map(F.lit, period)) for period in (first, second)]
    merged = summaries.where(in_period[0] | in_period[1]).groupBy("currency_type").agg(
        *[F.coalesce(F.sum(F.when(p, F.col("loans"))), F.lit(0)).alias(f"loans_{n}") for n, p in zip("ab", in_period)],
        *[F.kll_merge_agg_double(F.when(p, F.col("rates"))).alias(f"rates_{n}") for n, p in zip("ab", in_period)])
    # Each period's loans as 1000 equal parts, each at its middle rate; a running sum over both gives the gap at every rate.
    middles = F.array(*[F.lit((i + 0.5) / PARTS) for i in range(PARTS)])
    group = ["currency_type", "loans_a", "loans_b"]
    parts = [merged.select(*group, F.explode_outer(F.when(F.col(f"loans_{n}") > 0, F.kll_sketch_get_quantile_double(f"rates_{n}", middles))).alias("rate"), F.lit(part).alias("part"))
             for n, part in (("a", 1), ("b", -1))]
    steps = parts[0].unionByName(parts[1]).groupBy(*group, "rate").agg(F.sum("part").alias("step"))
    gap = F.abs(F.sum("step").over(Window.partitionBy("currency_type").orderBy("rate"))) / PARTS
    return steps.withColumn("gap", gap).groupBy(*group).agg(F.max("gap").alias("gap")).select(
        *group, F.when((F.col("loans_a") > 0) & (F.col("loans_b") > 0), F.col("gap")).alias("largest_gap"))


def rate_distribution_shift(spark: SparkSession, tables_dir: str,
                            first: tuple[dt.date, dt.date] = (dt.date(2023, 1, 1), dt.date(2023, 12, 31)),
                            second: tuple[dt.date, dt.date] = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))) -> DataFrame:
    """Keep rate summaries of the loans loaded so far, add those of newer files, and compare two periods."""
    lake = Lake.fresh(spark, "rate_summaries")
    lines = inputs.loan_lines(spark, tables_dir)
    old = F.coalesce(F.col(FILE_MODIFIED) <= bookmark_of(inputs.stored_bookmarks(spark, tables_dir), LOAN_PROCESS), F.lit(False))
    for batch, part in (("loaded", old), ("new", ~old)):
        lake.append_batch("rate_summaries", rate_summaries(silver_loans(type_loan_lines(lines.where(part)))), batch)
    summaries = lake.read("rate_summaries") if lake.exists("rate_summaries") else rate_summaries(inputs.loans(spark, tables_dir))
    return largest_rate_gap(summaries, first, second)


def _smoothed(series: Column) -> Column:
    """Level, trend and twelve seasons after a series of (month, loans), months counted from year 0."""
    start = F.struct(series[0]["loans"].cast("double").alias("level"), F.lit(0.0).alias("trend"),
                     F.array_repeat(F.lit(0.0), 12).alias("seasons"))

    def step(state: Column, month: Column) -> Column:
        at, loans = month["month"] % 12, month["loans"]
        level = 0.3 * (loans - F.get(state["seasons"], at)) + 0.7 * (state["level"] + state["trend"])
        trend = 0.1 * (level - state["level"]) + 0.9 * state["trend"]
        seasons = F.transform(state["seasons"], lambda s, i: F.when(i == at, 0.2 * (loans - level) + 0.8 * s).otherwise(s))
        return F.struct(level.alias("level"), trend.alias("trend"), seasons.alias("seasons"))

    return F.aggregate(F.slice(series, 2, F.greatest(F.size(series), F.lit(1))), start, step)


def monthly_volume_forecast(spark: SparkSession, tables_dir: str, months: int = 6) -> DataFrame:
    """Number of loans per currency expected in the next months, from level, trend and season of the months so far."""
    number = (F.year("date") * 12 + F.month("date") - 1).alias("month")
    monthly = stored(inputs.loans(spark, tables_dir).where("date is not null").groupBy("currency_type", number).agg(
        F.count(F.lit(1)).alias("loans")), "monthly-loans")
    latest = monthly.agg(F.max("month")).scalar()
    every = monthly.groupBy("currency_type").agg(F.min("month").alias("first")).select(
        "currency_type", F.explode(F.sequence(F.col("first"), latest)).alias("month"), F.lit(0).cast("long").alias("loans"))
    # The calendar bounds a series, so one row can hold it.
    series = every.unionByName(monthly).groupBy("currency_type", "month").agg(F.sum("loans").alias("loans")).groupBy("currency_type").agg(
        F.sort_array(F.collect_list(F.struct("month", "loans"))).alias("series"))
    ahead = series.select("currency_type", F.element_at("series", -1)["month"].alias("last"), _smoothed(F.col("series")).alias("state"),
                          F.explode(F.sequence(F.lit(1), F.lit(months))).alias("ahead"))
    month = F.col("last") + F.col("ahead")
    expected = F.col("state.level") + F.col("ahead") * F.col("state.trend") + F.get(F.col("state.seasons"), month % 12)
    return ahead.where(month < 10_000 * 12).select(
        "currency_type", F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        F.greatest(expected, F.lit(0.0)).alias("loans"))


def one_slip_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (left, right, slips) of texts that are equal or become equal by adding, removing or replacing one character.

    ``left`` and ``right`` have one column of different texts.  Texts meet by
    what is left of them without one character, and never all against all: a
    replaced character leaves both the same at the same place, an added one
    leaves the longer as the shorter.

    A text has about twice as many keys as characters, which size estimates
    don't see: the keys are shuffled, never broadcast, and carry a hash of the
    text instead of the text.
    """
    def texts_of(texts: DataFrame, name: str) -> DataFrame:
        text = F.col(texts.columns[0])
        # In as many parts as the keys need, not as few as the texts would do with.
        parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return texts.select(text.alias(name), F.xxhash64(text).alias(f"{name}_hash")).repartition(parts, f"{name}_hash")

    def keys(texts: DataFrame, name: str, whole: int, cut: int) -> DataFrame:
        text, own = F.col(name), F.col(f"{name}_hash")
        rests = texts.select(own, F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.xxhash64(
            F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))).alias("rests"))
        found = F.concat(
            F.array(F.xxhash64(F.lit(0), own), F.xxhash64(F.lit(whole), own)),
            F.transform("rests", lambda rest, i: F.xxhash64(i + 1, rest)),
            F.transform(F.array_distinct("rests"), lambda rest: F.xxhash64(F.lit(cut), rest)))
        return rests.select(own, F.explode(found).alias("key"))

    left, right = texts_of(left, "left"), texts_of(right, "right")
    met = keys(left, "left", -1, -2).join(keys(right, "right", -2, -1).hint("merge"), "key").select("left_hash", "right_hash").distinct()
    return met.join(left.hint("merge"), "left_hash").join(right.hint("merge"), "right_hash").select(
        "left", "right", F.levenshtein("left", "right", 1).alias("slips")).where("slips >= 0")


def near_equal_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known customers among online sign-ups, also if the email has one typing slip."""
    def with_email(people: DataFrame, key: str, name: str) -> DataFrame:
        return people.select(key, F.nullif(F.lower(F.trim("email")), F.lit("")).alias(name)).where(F.col(name).isNotNull())

    signups = with_email(inputs.signups(spark, tables_dir), "signup_id", "signup_email")
    customers = with_email(inputs.customers_now(spark, tables_dir), "customer_id", "customer_email")
    pairs = one_slip_apart(signups.select("signup_email").distinct(), customers.select("customer_email").distinct()).withColumnsRenamed(
        {"left": "signup_email", "right": "customer_email"})
    return signups.join(pairs.hint("merge"), "signup_email").join(customers.hint("merge"), "customer_email").select(
        "signup_id", "customer_id", "signup_email", "customer_email", "slips")


def spread_risk(own: DataFrame, contacts: DataFrame, rounds: int = 22, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """(customer_id, contacts, spread_risk) of customers with a shared contact.

    ``own`` has customer_id and own_risk; ``contacts`` has customer_id and
    contact, each contact held by two customers or more.  A customer's risk is
    half their own and half the mean of their contacts' risks, which are the
    means of their holders'.  Each round halves the distance to the solution
    at least, so 22 leave less than a millionth.

    Holders of a contact that many share are spread over several tasks.
    """
    holders = contacts.groupBy("contact").agg(F.ceil(F.count(F.lit(1)) / rows_per_task).cast("int").alias("parts"))
    links = stored(contacts.join(holders, "contact").join(own, "customer_id").withColumn(
        "part", F.pmod(F.xxhash64("customer_id"), F.col("parts")).cast("int")), "contact-links")
    risk = links.select("customer_id", "own_risk", F.col("own_risk").alias("spread_risk")).distinct()
    for done in range(1, rounds + 1):
        of_contact = links.join(risk.select("customer_id", "spread_risk"), "customer_id").groupBy("contact").agg(
            F.avg("spread_risk").alias("contact_risk"), F.max("parts").alias("parts")).select(
            "contact", "contact_risk", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        risk = links.join(of_contact, ["contact", "part"]).groupBy("customer_id").agg(
            F.count(F.lit(1)).cast("int").alias("contacts"), (F.max("own_risk") / 2 + F.avg("contact_risk") / 2).alias("spread_risk"))
        if done % 4 == 0:
            risk = stored(risk, "spread-risk")
    return risk


def connected_risk_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's own credit risk and what it becomes when risk spreads along shared contact details."""
    customers = inputs.customers_now(spark, tables_dir)
    flagged = latest_risk_per_customer(spark, tables_dir).where("flag = 'True'").select("customer_id", F.lit(1.0).alias("flagged"))
    own = stored(customers.select("customer_id").join(flagged, "customer_id", "left").select(
        "customer_id", F.coalesce("flagged", F.lit(0.0)).alias("own_risk")), "own-risk")
    details = stored(contact_details(customers), "contacts")
    shared = details.groupBy("contact").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1").select("contact")
    spread = spread_risk(own, details.join(shared, "contact"))
    return own.join(spread, "customer_id", "left").select(
        "customer_id", "own_risk", F.coalesce("contacts", F.lit(0)).alias("contacts"), F.coalesce("spread_risk", "own_risk").alias("spread_risk"))
