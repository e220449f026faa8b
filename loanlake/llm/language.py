"""Language identification with a string kernel.

Two texts are as similar as the share of character n-grams (of all lengths up
to LONGEST) that occur in both.  The kernel is evaluated against a few landmark
texts only (Nystroem's method), and kernel ridge regression of one language
against the rest gives each language a score.  A batch of texts is scored by
two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.quality import learns
from loanlake.llm.shared import slices

#: N-grams of 1 to LONGEST bytes share WIDTH columns.
LONGEST, WIDTH = 4, 8192
#: Most texts per language that the model is fitted on, and landmarks among them.
ROWS_PER_LANGUAGE, LANDMARKS = 1000, 160
RIDGE = 1e-3
_FOLD = np.full(256, 32, np.uint32)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


def ngram_presence(texts: list[bytes | None]) -> np.ndarray:
    """Which n-grams of letters each text holds, whole texts, as rows of zeros and ones."""
    rows = np.zeros((len(texts), WIDTH), np.float32)
    for row, text in zip(rows, texts):
        letters = _FOLD[np.frombuffer(b" " + (text or b"") + b" ", np.uint8)]
        letters = letters[np.append(True, (letters[1:] != 32) | (letters[:-1] != 32))]
        code = np.zeros(len(letters), np.uint32)
        for length in range(1, min(LONGEST, len(letters)) + 1):
            code = (code[:len(letters) - length + 1] * np.uint32(0x9E3779B1)) + letters[length - 1:] * np.uint32(2 * length + 1)
            row[((code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(19)] = 1
    return rows


def _kernel(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    return (rows @ landmarks.T) / np.sqrt(np.maximum(1, rows.sum(1)[:, None] * landmarks.sum(1)[None, :]))


@dataclass
class LanguageModel:
    """Landmark texts and the weight of each for every language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, languages: list[str], landmarks: int = LANDMARKS) -> LanguageModel:
        known = sorted(set(languages))
        chosen = rows[np.random.default_rng(5).permutation(len(rows))[:landmarks]]
        values, vectors = np.linalg.eigh(_kernel(chosen, chosen).astype(np.float64))
        keep = values > 1e-6 * values[-1]
        root = vectors[:, keep] / np.sqrt(values[keep])
        mapped = _kernel(rows, chosen) @ root
        wanted = (np.array(languages)[:, None] == np.array(known)[None, :]) * 1.0
        balance = (len(rows) / wanted.sum(0))[wanted.argmax(1)][:, None]
        solved = np.linalg.solve(mapped.T @ (balance * mapped) + RIDGE * len(rows) * np.eye(mapped.shape[1]), mapped.T @ (balance * wanted))
        return cls(known, chosen, (root @ solved).astype(np.float32))

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of all positive scores."""
        scores = np.maximum(_kernel(ngram_presence(texts), self.landmarks) @ self.weights, 1e-6)
        best = scores.argmax(1)
        return [self.languages[i] for i in best.tolist()], scores.max(1) / scores.sum(1)


def _presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = np.packbits(ngram_presence(batch["text"].cast(pa.binary()).to_pylist()).astype(bool), axis=1)
        yield pa.record_batch({"lang": batch["lang"], "presence": pa.array([r.tobytes() for r in rows], pa.binary())})


def fit_languages(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on rows with a text and a lang that are not held out, sampled by a hash to a number per language."""
    known = docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).where("text rlike '\\\\p{L}' and lang is not null").where(learns(F.col("doc_id")))
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, rows_per_language / n)])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    table = known.where(draw < share[F.col("lang")]).select("text", "lang").mapInArrow(_presence, "lang string, presence binary").toArrow()
    if not len(table):
        return None
    packed = np.frombuffer(b"".join(table["presence"].to_pylist()), np.uint8).reshape(len(table), -1)
    return LanguageModel.fit(np.unpackbits(packed, axis=1).astype(np.float32), table["lang"].to_pylist())


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language from its text.

    Takes doc_id, text and lang; other columns are ignored, and lang is only
    learned from.  Returns doc_id, held_out, lang_pred and score (0 to 1).
    Texts that are null or hold no letter, and all texts if there is nothing to
    learn from, are `und` with score 0.  A null doc_id counts as held out.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), "lang")
    model = fit_languages(docs)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                languages, scores = model.predict(part["text"].cast(pa.binary()).to_pylist()) if model else (["und"] * len(part), np.zeros(len(part)))
                letters = part["letters"].to_pylist()
                yield pa.record_batch({
                    "doc_id": part["doc_id"],
                    "lang_pred": pa.array([lang if ok else "und" for lang, ok in zip(languages, letters)]),
                    "score": pa.array(np.where(letters, scores, 0.0), pa.float64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.coalesce(F.expr("text rlike '\\\\p{L}'"), F.lit(False)).alias("letters"))
    return texts.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double").select(
        "doc_id", (~learns(F.col("doc_id"))).alias("held_out"), "lang_pred", "score")
