"""Token counts and ids through a tokenizer file of the `tokenizers` library.

Encoding is the costly part, and words repeat.  A text is therefore cut at
spaces where the tokenizer cuts it too, and each distinct piece is encoded once
per worker.  Counts are also kept across runs in a cache table, by digests of
content and tokenizer, so a text that was counted before is not encoded again.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.shared import offsets, slices

#: Distinct pieces that a worker remembers, about 200 bytes each; it starts anew beyond them.
REMEMBERED = 200_000
#: Distinct words that a worker keeps in Arrow arrays, about 35 bytes each; beyond them it keeps those in use.
KEPT_WORDS = 400_000
#: Bytes of text cut into pieces at a time.
_SLICE = 8 << 20
#: How tokenizers that drop white space part words, digits and marks.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_MARKS, _LAST_LATIN = ".,;:!?", "\u024f"


class Encoder:
    """Encodes texts with one tokenizer, without added special tokens, remembering pieces."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # Both kinds of tokenizer part a run of letters from the marks after it.
        steps = json.loads(definition)
        kinds = [step["type"] for step in (steps["normalizer"] or {}).get("normalizers", [])]
        first = (steps["pre_tokenizer"] or {}).get("pretokenizers", [steps["pre_tokenizer"] or {}])[0]
        self._folds = kinds == ["NFC", "Replace", "Lowercase"]
        self._parts_words = (self._folds and first.get("pattern") == {"Regex": _WORD_PATTERN}) or (
            steps["normalizer"] is None and first.get("type") == "ByteLevel" and first["use_regex"] and not first["add_prefix_space"])
        self._known: dict[str, bytes] = {}
        self._words, self._word_ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit numbers."""
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def remembered(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct pieces."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        known, other = self._known, []
        for piece in pieces:
            if piece not in known:
                ids = self._of_word(piece)
                if ids is None:
                    other.append(piece)
                else:
                    known[piece] = ids
        known.update(zip(other, self.ids(other)))
        return [known[piece] for piece in pieces]

    def ids_of_words(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """Ids of each word, repeated ones too; Arrow arrays hold far more known words than a dict does."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        at = np.array(pc.fill_null(pc.index_in(distinct, value_set=self._words), -1))
        new = np.flatnonzero(at < 0)
        if len(new):
            if len(self._words) + len(new) > KEPT_WORDS:
                used = np.flatnonzero(at >= 0)
                self._words, self._word_ids = self._words.take(pa.array(at[used])), self._word_ids.take(pa.array(at[used]))
                at[used] = np.arange(len(used))
            at[new] = len(self._words) + np.arange(len(new))
            added = distinct.take(pa.array(new))
            ids = pa.array(self.remembered(added.to_pylist()), pa.large_binary())
            self._known.clear()  # the arrays keep them from here on
            self._words, self._word_ids = pa.concat_arrays([self._words, added]), pa.concat_arrays([self._word_ids, ids])
        return self._word_ids.take(pa.array(at).take(encoded.indices))

    def _of_word(self, piece: str) -> bytes | None:
        """Ids of a Latin word with marks after it, or None for any other piece.

        Such a word goes straight to the tokenizer's model: what comes before
        the model only folds its case.
        """
        folded = piece.lower() if self._folds else piece
        word = folded.rstrip(_MARKS)
        letters = word[1:] if word[:1] == " " else word
        if not self._parts_words or not letters.isalpha() or max(letters) > _LAST_LATIN:
            return None
        if word not in self._known:
            mapped = word.replace(" ", "\u0120") if word.isascii() else self._bytes.pre_tokenize_str(word)[0][0]
            self._known[word] = array("I", [token.id for token in self._model.tokenize(mapped)]).tobytes()
        marks = folded[len(word):]
        if marks and marks not in self._known:
            self._known[marks] = self.ids([marks])[0]
        return self._known[word] + self._known[marks] if marks else self._known[word]


@lru_cache(maxsize=2)
def shared_encoder(definition: str) -> Encoder:
    """A worker's encoder for one tokenizer, kept between tasks."""
    return Encoder(definition)


def word_ids(encoder: Encoder, texts: pa.Array) -> list[bytes]:
    """Ids of texts under a tokenizer that drops white space, so that words stand alone."""
    split = pc.ascii_split_whitespace(texts)
    ids, ends = encoder.ids_of_words(split.flatten()), np.array(split.offsets)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends - ends[0]), ids), pa.scalar(b"", pa.large_binary())).to_pylist()


def spaced_counts(encoder: Encoder, texts: pa.Array) -> np.ndarray:
    """Token counts under a byte-level tokenizer that keeps white space.

    Such a tokenizer joins a single space to the word after it, so a text can
    be cut before a space with a word after it.  Texts with other runs of white
    space around a space are encoded whole.
    """
    split = pc.split_pattern(texts, " ")
    lengths = np.diff(np.array(split.offsets))
    first = offsets(lengths)
    pieces = split.flatten().dictionary_encode()
    words, at = pieces.dictionary.to_pylist(), np.array(pieces.indices)
    unsafe = np.fromiter((not w or w[0].isspace() for w in words), bool, len(words))[at]
    unsafe[first] = False
    counts = np.fromiter((len(ids) // 4 for ids in encoder.remembered([" " + w for w in words])), np.int64, len(words))[at]
    opening = [words[i] for i in at[first].tolist()]
    distinct = list(set(opening))
    known = dict(zip(distinct, encoder.remembered(distinct)))
    counts[first] = [len(known[w]) // 4 for w in opening]
    totals = np.add.reduceat(counts, first) if len(first) else first
    whole = np.flatnonzero(np.logical_or.reduceat(unsafe, first)) if len(first) else first
    totals[whole] = [len(ids) // 4 for ids in encoder.ids([texts[i].as_py() for i in whole.tolist()])]
    return totals


def _count(definition: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        for batch in slices(batches, "text", _SLICE):
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": pa.array(spaced_counts(encoder, batch["text"]), pa.int64())})

    return count


def token_counts(docs: DataFrame, tokenizer_file: str, cache: str, limit: int = 512) -> DataFrame:
    """Count tokens through a cache table of (tokenizer, digest, n_tokens) at path `cache`.

    Takes doc_id (long) and text; other columns are ignored.  `tokenizer_file`
    is a byte-level tokenizer that keeps white space, read on the Spark driver.
    Only distinct texts missing in the cache are encoded; they are appended to
    it.  Returns, per row, doc_id, n_bytes, n_tokens and over_limit (more than
    `limit` tokens).  A null text counts as empty.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    version = hashlib.sha256(definition.encode()).hexdigest()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = docs.select("doc_id", F.sha2("text", 256).alias("digest"), F.octet_length("text").cast("long").alias("n_bytes"), "text")
    spark.createDataFrame([], "digest string, n_tokens long, tokenizer string").write.mode("append").partitionBy("tokenizer").parquet(cache)

    def cached() -> DataFrame:
        # A retried append may have stored a digest twice.
        table = spark.read.schema("digest string, n_tokens long, tokenizer string").parquet(cache)
        return table.where(F.col("tokenizer") == version).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    # One row stands for each missing digest; joining on row and digest spreads a text's many copies.
    chosen = keyed.groupBy("digest").agg(F.min("doc_id").alias("chosen")).join(cached(), "digest", "left_anti").withColumnRenamed("digest", "absent")
    stands = (F.col("digest") == F.col("absent")) & F.col("doc_id").eqNullSafe(F.col("chosen"))
    missing = keyed.join(chosen.hint("shuffle_hash"), stands).select("digest", "text")
    counted = missing.mapInArrow(_count(definition), "digest string, n_tokens long").withColumn("tokenizer", F.lit(version))
    counted.write.mode("append").partitionBy("tokenizer").parquet(cache)
    return keyed.join(cached(), "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
