"""Drawing documents that resemble a target corpus, by importance resampling.

Texts are bags of word runs, hashed into buckets.  A bucket's gain is the log
ratio of its share in the target texts to its share in the corpus; a document
weighs the sum of its runs' gains.  Gumbel noise made from the document's id
turns the heaviest documents into a draw without replacement whose chances are
in proportion to the exponentials of the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.shared import slices
from loanlake.sources.lake import stored

#: Runs of bytes that part words: ASCII other than digits and lower-case letters.
_SEPARATORS = regex.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Thousandths: weights and scores are whole numbers of them.
SCALE = 1000


def _run_pattern(length: int) -> regex.Pattern:
    """Runs of `length` words between single spaces; scanned with overlaps it finds every one."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (length - 1))


def text_buckets(text: bytes | None, buckets: int, longest: int = 1) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each run of 1 to `longest` words."""
    spaced = _SEPARATORS.sub(b" ", (text or b"").lower()).strip(b" ")
    runs = [np.fromiter((zlib.crc32(m[0]) for m in _run_pattern(n).finditer(spaced, overlapped=True)), np.uint32)
            for n in range(1, longest + 1)]
    return len(runs[0]), np.concatenate(runs) % np.uint32(buckets)


def _bucketed(docs: DataFrame, buckets: int, longest: int, id_column: str | None = None) -> DataFrame:
    kind = docs.schema[id_column].dataType.simpleString() if id_column else "long"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [text_buckets(t, buckets, longest) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array([n for n, _ in found], pa.int64()),
                                   "buckets": pa.array([b.tobytes() for _, b in found], pa.binary())})

    key = F.col(id_column) if id_column else F.lit(None).cast("long")
    return docs.select(key.alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        scan, f"doc_id {kind}, n_words long, buckets binary")


def _bucket_counts(bucketed: DataFrame, buckets: int) -> np.ndarray:
    """Runs per bucket over all texts; only the totals, one per bucket, leave the tasks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for cell in batch["buckets"]:
                total += np.bincount(np.frombuffer(cell.as_buffer(), np.uint32), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used, pa.int64()), "runs": pa.array(total[used], pa.int64())})

    table = bucketed.select("buckets").mapInArrow(count, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[np.asarray(table["bucket"])] = np.asarray(table["runs"])
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed shares in target and corpus, in thousandths, rounded down."""
    size, corpus_runs, target_runs = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(SCALE * math.log((t + 1) * (corpus_runs + size) / ((s + 1) * (target_runs + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _places(rows: DataFrame, order: list) -> DataFrame:
    """Rows with their place (1, 2, 3...) in one order over all rows, sorted by range and not in a single task."""
    # The generated ids hold the partition's number above 33 bits for the row's place in it.
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    sorted_rows = stored(sorted_rows, "ordered")
    part = F.shiftright("at", 33)
    sizes = sorted(sorted_rows.groupBy(part.alias("part")).count().collect())
    before, starts = 0, []
    for number, size in sizes:
        starts.append((number, before))
        before += size
    starts = F.broadcast(rows.sparkSession.createDataFrame(starts, "part long, before long"))
    return sorted_rows.withColumn("part", part).join(starts, "part").withColumn(
        "place", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1).drop("part", "before", "at")


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000,
                     longest: int = 1, seed: int = 2024) -> DataFrame:
    """Weigh every document by its likeness to the target texts and draw `percent` of them.

    Returns doc_id, n_words, n_features (runs of 1 to `longest` words), weight,
    score (weight and noise) and rank: 1, 2, 3... by score among the drawn,
    null for the rest.  Documents under `least_words` words are weighed but
    never drawn.  Ties go to the smaller doc_id.

    Takes doc_id and text of `docs` and text of `target`; other columns are
    ignored.  A null text has no words and weighs 0.  A null doc_id draws its
    noise from empty text.  Repeated rows are weighed and drawn one by one.
    """
    bucketed = stored(_bucketed(docs, buckets, longest, "doc_id"), "buckets")
    gains = bucket_gains(_bucket_counts(bucketed, buckets), _bucket_counts(_bucketed(target, buckets, longest), buckets))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gains[np.frombuffer(cell.as_buffer(), np.uint32)].sum()) for cell in batch["buckets"]]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_words": batch["n_words"],
                "n_features": pc.divide(pc.cast(pc.binary_length(batch["buckets"]), pa.int64()), 4),
                "weight": pa.array(weights, pa.int64())})

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-SCALE * F.log(-F.log(chance)))
    scored = bucketed.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long").withColumns(
        {"score": F.col("weight") + noise, "long_enough": F.col("n_words") >= least_words})
    placed = _places(scored, [F.desc("long_enough"), F.desc("score"), F.asc("doc_id")])
    drawn = percent * bucketed.where(F.col("n_words") >= least_words).count() // 100
    return placed.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def resampled_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The documents that `importance_ranks` draws, with all their columns; rows of one doc_id are taken together."""
    drawn = importance_ranks(docs, target, **options).where("rank is not null").select(F.col("doc_id").alias("drawn_id"))
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["drawn_id"]), "left_semi")
