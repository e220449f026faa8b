"""Near-duplicate documents by min-max hashing of word shingles.

A signature keeps both the smallest and the largest value of a shingle set
under each random permutation, which gives two values for one hash evaluation.
Documents that agree on a band of values are candidates.  Candidates are
gathered into groups, and links are confirmed on full shingle sets there:

* Equal shingle sets form one class and are compared once.
* A group is compared in chunks.  Members linked to the group's hub document
  are known to be connected, so only the others are compared with every chunk;
  a group of many copies of one text costs one comparison per copy.
* Inside a chunk, a document is compared only with those it shares a band with
  and is not connected to yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.operators.components import connected_components
from loanlake.llm.shared import Words, mix, offsets, row_key, sequence_hashes, slices, unused_name
from loanlake.sources.lake import stored

#: Permutations; each gives two signature values.
PERMUTATIONS = 100
#: Values in a band.  40 bands of 5 miss a pair of similarity 0.8 once in 10**7.
BAND = 5
#: Documents of a candidate group that one task compares, and their shingles, on average.
CHUNK, CHUNK_SHINGLES = 1000, 4_000_000


def shingle_sets(texts: list[bytes | None], shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts in one array, and their number per text.

    Words are folded to lower case in A-Z.  A text with fewer words than a
    shingle has one shingle, its whole sequence; one without words has none.
    """
    words = Words.of(texts, lower=True)
    grams, sets = sequence_hashes(words.hashes, shingle), []
    for start, count in zip(offsets(words.counts).tolist(), words.counts.tolist()):
        if count >= shingle:
            sets.append(np.unique(grams[start:start + count - shingle + 1]))
        else:
            sets.append(mix(sequence_hashes(words.hashes[start:start + count], count) + np.uint64(count)) if count else grams[:0])
    return np.concatenate([grams[:0], *sets]), np.fromiter(map(len, sets), np.int64, len(sets))


def _signatures(shingle: int):
    keys = np.random.default_rng(11).integers(0, 1 << 63, (2, PERMUTATIONS), dtype=np.uint64)
    keys[1] |= np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            flat, counts = shingle_sets(batch["text"].cast(pa.binary()).to_pylist(), shingle)
            full = np.flatnonzero(counts)
            at, values = offsets(counts)[full], np.empty((2 * PERMUTATIONS, len(full)), np.uint64)
            set_keys = np.zeros(len(counts), np.uint64)
            if len(full):
                for i, (add, times) in enumerate(keys.T):
                    permuted = (flat ^ add) * times
                    values[i] = np.minimum.reduceat(permuted, at)
                    values[i + PERMUTATIONS] = np.maximum.reduceat(permuted, at)
                set_keys[full] = mix(np.add.reduceat(mix(flat), at) + counts[full].astype(np.uint64))
            bands = np.stack(_bands(values), axis=1)
            lists = np.zeros(len(counts), np.int64)
            lists[full] = bands.shape[1]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "row": batch["row"], "n_shingles": pa.array(counts),
                "set_key": pa.array(set_keys.view(np.int64), mask=counts == 0),
                "bands": pa.ListArray.from_arrays(np.append(0, np.cumsum(lists)).astype(np.int32), bands.ravel().view(np.int64)),
            })

    return sign


def _bands(values: np.ndarray) -> list[np.ndarray]:
    """One hash per band and text; rows of `values` are signature positions."""
    bands = []
    for first in range(0, len(values) - BAND + 1, BAND):
        key = np.full(values.shape[1], first, np.uint64)
        for row in values[first:first + BAND]:
            key = mix(key + row)
        bands.append(key)
    return bands


class Partners:
    """Which sets share a band with a given one."""

    def __init__(self, bands: np.ndarray, counts: np.ndarray):
        _, self.bands = np.unique(bands, return_inverse=True)
        self.ends = np.cumsum(counts)
        self.sets = np.repeat(np.arange(len(counts)), counts)[np.argsort(self.bands, kind="stable")]
        self.band_ends = np.cumsum(np.bincount(self.bands))

    def of(self, index: int) -> np.ndarray:
        own = self.bands[self.ends[index - 1] if index else 0:self.ends[index]].tolist()
        return np.unique(np.concatenate([self.sets[:0], *(self.sets[self.band_ends[b - 1] if b else 0:self.band_ends[b]] for b in own)]))


def link_labels(flat: np.ndarray, counts: np.ndarray, percent: int, settled: np.ndarray, probes: np.ndarray, partners: Partners) -> np.ndarray:
    """A component label per set, by comparing each probe with its partners.

    `settled` sets are known to be connected with each other.  Two sets link
    when 100 * intersection >= percent * union.  Partners that a probe is
    connected to already are passed over.
    """
    _, ids = np.unique(flat, return_inverse=True)
    at, marked, label = offsets(counts), np.zeros(len(ids) + 1, bool), np.arange(len(counts))
    if settled.any():
        label[settled] = np.flatnonzero(settled)[0]
    for probe in np.flatnonzero(probes).tolist():
        others = partners.of(probe)
        others = others[label[others] != label[probe]]
        if not len(others):
            continue
        own, sizes = ids[at[probe]:at[probe] + counts[probe]], counts[others]
        marked[own] = True
        of_others = ids[np.repeat(at[others] - offsets(sizes), sizes) + np.arange(sizes.sum())]
        common = np.add.reduceat(marked[of_others], offsets(sizes), dtype=np.int64)
        marked[own] = False
        linked = others[100 * common >= percent * (sizes + counts[probe] - common)]
        if len(linked):
            joined = np.unique(np.append(label[linked], label[probe]))
            label[np.isin(label, joined)] = joined[0]
    return label


def _compare(shingle: int, percent: int):
    """Links inside one chunk of a group, and which sets stay apart from the hub's."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("hub", "descending"), ("probe", "descending"), ("set_key", "ascending")])
        keys, first = np.unique(table["set_key"].to_numpy(), return_index=True)
        table = table.take(np.sort(first))
        keys = table["set_key"].to_numpy()
        flat, counts = shingle_sets(table["text"].cast(pa.binary()).to_pylist(), shingle)
        settled, probes = table["settled"].to_numpy(), table["probe"].to_numpy()
        bands = table["bands"].combine_chunks()
        partners = Partners(bands.flatten().to_numpy(), bands.value_lengths().to_numpy())
        if not settled.any() and not probes.any():
            # What links to the first set (the hub, if any) is connected; the rest is compared with its partners.
            start = np.zeros(len(keys), bool)
            start[0] = True
            settled = link_labels(flat, counts, percent, ~start & start, start, partners) == 0
            probes = ~settled
        label = link_labels(flat, counts, percent, settled, probes, partners)
        return pa.table({"a": keys, "b": keys[label], "apart": label != label[0]})

    return compare


def _similar_sets(docs: DataFrame, sets: DataFrame, shingle: int, percent: int, chunk: int) -> DataFrame:
    """Confirmed links (a, b) between classes of equal sets, enough to connect all that are linked."""
    schema = "a long, b long, apart boolean"
    rows = sets.select("set_key", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high"), F.count("*").alias("size")).where("low != high")
    # A set has at most as many bands as a signature, however many rows hold it.
    candidates = stored(rows.join(shared, "band").groupBy("set_key").agg(
        F.collect_set("band").alias("bands"), F.collect_set("low").alias("lows"), F.sum("size").alias("weight")), "candidates")
    groups = connected_components(candidates.select("set_key", F.explode("lows").alias("low"))).withColumnRenamed("node", "set_key")
    one_text = sets.groupBy("set_key").agg(F.min("row").alias("row"), F.min("n_shingles").alias("n_shingles"))
    members = groups.join(candidates.drop("lows"), "set_key").join(one_text, "set_key")
    sizes = members.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / chunk), F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES)).cast("int").alias("chunks"),
        F.max_by("set_key", F.struct("weight", "set_key")).alias("hub"))
    members = stored(members.join(sizes, "component").select(
        "set_key", "component", "chunks", (F.col("set_key") == F.col("hub")).alias("hub"),
        F.pmod(F.xxhash64("set_key"), "chunks").cast("int").alias("chunk"), "row", "bands"), "members")
    # Whole texts are shuffled once; later steps read the candidates' texts only.
    texts = stored(docs.join(members.hint("shuffle_hash"), "row").drop("row"), "texts")
    every_chunk = F.explode(F.expr("if(hub, sequence(0, chunks - 1), array(chunk))"))
    compared = stored(
        texts.select("component", every_chunk.alias("chunk"), "set_key", "text", "bands", "hub", F.lit(False).alias("settled"), F.lit(False).alias("probe"))
        .groupBy("component", "chunk").applyInArrow(_compare(shingle, percent), schema), "links")
    links = compared.select("a", "b")
    # In groups of several chunks, what is not linked to the hub is compared with the other chunks too.
    apart = compared.where("apart").select(F.col("a").alias("set_key")).distinct()
    apart = stored(members.where("chunks > 1").join(apart, "set_key").withColumn("part", F.xxhash64("set_key", F.lit(1))), "apart")
    if apart.isEmpty():
        return links
    parts = apart.groupBy("component").agg(F.ceil(F.count("*") / chunk).cast("int").alias("parts"))
    apart = apart.join(parts, "component").select("set_key", F.pmod("part", "parts").cast("int").alias("part"))
    # Texts are met by set, not by component: one component may hold most of them.
    places = members.drop("row", "bands").where("chunks > 1").join(parts, "component").join(apart, "set_key", "left")
    placed = texts.select("set_key", "text", "bands").join(places, "set_key")
    columns = ["component", "chunk", "part", "set_key", "text", "bands", F.lit(False).alias("hub")]
    present = placed.withColumn("settled", F.isnull("part")).withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    probing = placed.where("part is not null").withColumn("chunk", F.explode(F.expr("sequence(0, chunks - 1)")))
    again = (present.select(*columns, "settled", F.lit(False).alias("probe"))
             .union(probing.select(*columns, F.lit(False), F.lit(True)))
             .groupBy("component", "chunk", "part").applyInArrow(_compare(shingle, percent), schema))
    return links.union(again.select("a", "b"))


def _placed(docs: DataFrame, shingle: int, percent: int, chunk: int) -> DataFrame:
    """Every row's doc_id, row key, n_shingles and component, null for texts without words."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("row", row_key("doc_id", "text"))
    signed = stored(docs.mapInArrow(_signatures(shingle), "doc_id long, row long, n_shingles long, set_key long, bands array<long>"), "signatures")
    links = _similar_sets(docs.select("row", "text"), signed.where("set_key is not null"), shingle, percent, chunk)
    components = connected_components(links)
    return signed.join(components.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "doc_id", "row", "n_shingles", F.coalesce("component", "set_key").alias("component"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, chunk: int = CHUNK) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of percent/100 or more.

    Takes doc_id (long) and text; other columns are ignored.  Returns, per row,
    doc_id, n_shingles, component_id (the smallest doc_id reachable over links,
    its own included) and kept (doc_id = component_id).  Null texts and texts
    without words link with nothing.  A null doc_id is passed over as a
    component id unless the whole component has none, and is kept only then.
    Rows that repeat a doc_id are compared like any others.
    """
    placed = _placed(docs, shingle, percent, chunk)
    lowest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(lowest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_per_group(docs: DataFrame, shingle: int = 5, percent: int = 80, chunk: int = CHUNK) -> DataFrame:
    """The documents with one row per group of near duplicates, that of the smallest doc_id, and all their columns.

    Texts without words all stay, as do rows that repeat both doc_id and text.
    """
    row = unused_name(docs, "kept_row")
    placed = _placed(docs, shingle, percent, chunk)
    # A text without words is a group of its own.
    kept = placed.groupBy(F.isnull("component"), F.coalesce("component", "row")).agg(F.min_by("row", F.struct(F.isnull("doc_id"), "doc_id", "row")).alias(row))
    key = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.join(kept.select(row).distinct().hint("shuffle_hash"), key == F.col(row), "left_semi")
