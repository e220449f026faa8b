"""Quality scores learned from trusted positives and unlabelled text.

Good documents are known, bad ones are not: the rest of the corpus is a mixture
of both.  A linear model is fitted on the non-negative unbiased risk

    prior * E_good[loss(+)] + max(0, E_all[loss(-)] - prior * E_good[loss(-)])

where `prior` is the share of good documents in the corpus.  With the squared
loss its minimum follows from means of products of the inputs, so every
unlabelled document counts, each task adds up its own, and only the sums leave
the tasks.  The ridge is raised as far as the second term needs to stay above
zero, but for its sampling error.  The prior itself is estimated from the scores: it is at most the share
of all documents above a score divided by that of good ones which that score
did not learn from.

Inputs are the frequencies of neighbouring character classes (letters by case,
digits, white space and single punctuation marks), which tell prose from
listings, shouting and symbol noise in any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.shared import slices
from loanlake.sources.lake import stored

#: Most labelled good rows that the model is fitted on; the unlabelled ones are all used.
GOOD_ROWS = 5_000
#: Texts whose inputs a task holds at once.
PART_ROWS = 500
_MARKS = b".,;:!?'\"()-|#*$%&/<>=_"
_CLASSES = 7 + len(_MARKS)
_INPUTS = _CLASSES**2 + 1
_CLASS = np.zeros(256, np.int64)
_CLASS[128:] = 1
for _i, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n"), 2):
    _CLASS[list(_bytes)] = _i
for _i, _byte in enumerate(_MARKS, 7):
    _CLASS[_byte] = _i


def text_features(texts: list[bytes | None]) -> np.ndarray:
    """Square roots of the frequencies of neighbouring character classes, and a constant."""
    rows = np.zeros((len(texts), _INPUTS), np.float32)
    rows[:, -1] = 1
    for row, text in zip(rows, texts):
        if text:
            classes = _CLASS[np.frombuffer(b"\n" + text, np.uint8)]
            row[:-1] = np.sqrt(np.bincount(classes[:-1] * _CLASSES + classes[1:], minlength=_CLASSES**2) / len(text))
    return rows


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut so that neither the texts nor their inputs take much memory at once."""
    for batch in slices(batches, "text"):
        for first in range(0, len(batch), PART_ROWS):
            yield batch.slice(first, PART_ROWS)


def _features(batch: pa.RecordBatch) -> np.ndarray:
    return text_features(batch["text"].cast(pa.binary()).to_pylist())


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over a task's texts of the products of any two inputs, one row of the matrix per record."""
    total = np.zeros((_INPUTS, _INPUTS))
    for part in _parts(batches):
        rows = _features(part).astype(np.float64)
        total += rows.T @ rows
    if total[-1, -1]:
        yield pa.record_batch({"input": np.arange(_INPUTS), "sums": pa.FixedSizeListArray.from_arrays(total.ravel(), _INPUTS).cast(pa.list_(pa.float64()))})


def summed_products(texts: DataFrame) -> np.ndarray:
    """Sums over all texts of the products of any two inputs; the last input is 1, so the last value is their number."""
    sums = texts.select("text").mapInArrow(_products, "input long, sums array<double>").groupBy("input").agg(
        vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).toArrow().sort_by("input")
    if not sums.num_rows:
        return np.zeros((_INPUTS, _INPUTS))
    return np.asarray(sums["sums"].combine_chunks().flatten()).reshape(_INPUTS, _INPUTS)


def likeness(good: np.ndarray, mixed: np.ndarray, prior: float) -> np.ndarray:
    """Weights whose score tells how much denser good documents are at a text than all documents are.

    `good` and `mixed` are summed products.  `prior` times that score minimises
    the risk.  The ridge starts at one document's weight among all and grows
    until the estimated risk on bad documents is not negative, less the
    sampling error of the good ones.
    """
    ridge, error = 1 / mixed[-1, -1], good[-1, -1] ** -0.5
    good, mixed = good / good[-1, -1], mixed / mixed[-1, -1]
    while True:
        weights = np.linalg.solve(mixed + ridge * np.eye(len(mixed)), good[-1])
        if prior**2 * (weights @ mixed @ weights - prior * (weights @ good @ weights)) >= -error or ridge > 1:
            return weights
        ridge *= 10


def estimated_prior(good: np.ndarray, mixed_counts: np.ndarray, cuts: np.ndarray) -> float:
    """Share of good documents, from the good ones' scores and how many documents reach each cut."""
    rows = mixed_counts[0]
    reached = np.array([(good >= cut).mean() for cut in cuts])
    return float(min(1.0, ((mixed_counts / rows + rows**-0.5) / np.maximum(reached, 1e-9)).min()))


def learns(doc_id: Column) -> Column:
    """Whether a row may be learned from; the other fifth is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)) % 5 != 0


def _scores(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    return np.clip(_features(batch) @ weights, 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, good_rows: int = GOOD_ROWS) -> np.ndarray:
    """Fit the model on documents (doc_id, text) and labels (doc_id, quality 1 for good ones).

    Held-out rows are not used, nor are labels other than 1.  At most about
    `good_rows` good rows are, sampled by a hash of doc_id; of the others, all.
    With fewer than two good rows every score is one half.
    """
    docs = docs.select("doc_id", "text").where(learns(F.col("doc_id")))
    labels = labels.where("quality = 1").where(learns(F.col("doc_id"))).select("doc_id").distinct()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    chosen = labels.where(draw < good_rows / max(1, labels.count()))
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0
    trusted = stored(docs.join(chosen.hint("shuffle_hash"), "doc_id").select("text", half.alias("half")), "good-documents")
    learned, other = (summed_products(trusted.where(part)) for part in ("half", "not half"))
    if not learned[-1, -1] or not other[-1, -1]:
        return np.append(np.zeros(_INPUTS - 1), 0.5)
    mixed = summed_products(docs)
    weights = likeness(learned, mixed, 0.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            yield pa.record_batch({"score": pa.array(_features(batch) @ weights, pa.float64())})

    of_good = np.asarray(trusted.where("not half").select("text").mapInArrow(score, "score double").toArrow()["score"])
    # Cuts that all down to one tenth of the good documents reach, and one that all documents do.
    cuts = np.append(-np.inf, np.quantile(of_good, np.linspace(0, 0.9, 91)))

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(cuts), np.int64)
        for part in _parts(batches):
            counts += (_features(part) @ weights >= cuts[:, None]).sum(1)
        yield pa.record_batch({"cut": np.arange(len(cuts)), "documents": counts})

    counts = docs.select("text").mapInArrow(reach, "cut long, documents long").groupBy("cut").agg(F.sum("documents").alias("documents")).toArrow().sort_by("cut")
    prior = estimated_prior(of_good, np.asarray(counts["documents"]), cuts)
    return prior * likeness(learned + other, mixed, prior)


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document; returns doc_id, held_out, score (0 to 1) and predicted (score >= threshold).

    Takes doc_id and text; other columns are ignored.  A null text counts as
    empty; an empty text gets the model's constant.  Repeated rows are scored
    each.  A null doc_id counts as held out.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    weights = fit_quality(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(_scores(batch, weights), pa.float64())})

    scored = docs.mapInArrow(score, f"doc_id {kind}, score double")
    return scored.select("doc_id", (~learns(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score `threshold` or more, with all their columns.

    A null text counts as empty, and empty texts share one score, so they all
    stay or all go.  Repeated rows are judged alike.
    """
    weights = fit_quality(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            yield batch.filter(pa.array(_scores(batch, weights) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
