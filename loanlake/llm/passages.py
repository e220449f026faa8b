"""Removal of passages that repeat across or within documents.

A window is `window` consecutive words of one document.  Every word covered by
a window that also starts earlier (in a smaller id, or earlier in the same
document) goes.  Windows are counted exactly, yet no window travels alone:

1. Each window has a minimiser, the lowest hash of the short word groups in it.
   Consecutive windows with one minimiser travel as one packed string to the
   minimiser's bucket, so equal windows always meet.
2. A bucket sorts its windows by hash and compares the words of equal hashes.
3. The repeated spans go back to their documents, which are cut and joined.

Very common minimisers are counted first; their windows are dealt out by whole
content instead, and copies inside one slice of input are settled before the
shuffle, so that a passage shared by most documents fills no single bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.shared import Words, offsets, row_key, sequence_hashes, slices
from loanlake.sources.lake import stored

#: Words in the groups whose lowest hash is a window's minimiser.
GROUP = 3
#: Windows that one bucket holds on average.
BUCKET_WINDOWS = 400_000
#: A minimiser is very common from this share of all packed strings; at most its inverse can be.
COMMON_SHARE = 1 / 1000
_PACKED = pa.schema([("id", pa.int64()), ("row", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("text", pa.binary())])


def _packed_runs(words: Words, window: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, minimiser and routing hash of each packed string."""
    n = len(words.hashes) - window + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    group = min(GROUP, window)
    low, size, width = sequence_hashes(words.hashes, group), 1, window - group + 1
    while size * 2 <= width:
        low, size = np.minimum(low[:-size], low[size:]), size * 2
    low = np.minimum(low[:n], low[width - size:width - size + n])
    text_of = np.repeat(np.arange(len(words.counts)), words.counts)
    at = np.flatnonzero(text_of[:n] == text_of[window - 1:])
    low = low[at]
    alone = np.isin(low, common) if len(common) else np.zeros(len(at), bool)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (low[1:] != low[:-1]) | alone[1:] | (text_of[at[1:]] != text_of[at[:-1]])
    first = np.flatnonzero(new)
    route = low[first].copy()
    if alone.any():
        whole = sequence_hashes(words.hashes, window)
        route[alone[first]] = whole[at[first]][alone[first]]
    return at[first], np.diff(np.append(first, len(at))), low[first], route


def _common_minimisers(docs: DataFrame, window: int, share: float) -> tuple[np.ndarray, int]:
    """The minimisers of at least `share` of all packed strings, and the number of windows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, windows, low, _ = _packed_runs(Words.of(batch["text"].cast(pa.binary()).to_pylist()), window, np.zeros(0, np.uint64))
            values, counts = np.unique(low, return_counts=True)
            often = counts >= max(2, share * len(low))
            yield pa.record_batch({
                "low": pa.array([None, *values[often].view(np.int64).tolist()], pa.int64()),
                "strings": pa.array([len(low), *counts[often].tolist()], pa.int64()),
                "windows": pa.array([int(windows.sum()), *[0] * int(often.sum())], pa.int64()),
            })

    # A minimiser above twice the share of all is above the share in enough slices to be found here.
    counts = docs.select("text").mapInArrow(count, "low long, strings long, windows long").groupBy("low").agg(
        F.sum("strings").alias("strings"), F.sum("windows").alias("windows"))
    counts = stored(counts, "minimisers")
    total = counts.where("low is null").first()
    if total is None:
        return np.zeros(0, np.uint64), 0
    common = counts.where(F.col("low").isNotNull() & (F.col("strings") >= max(2, share * total["strings"]))).select("low").collect()
    return np.array([r["low"] for r in common], np.int64).view(np.uint64), total["windows"]


def _pack(window: int, common: np.ndarray, buckets: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))
        for batch in slices(batches, "text"):
            batch = batch.sort_by([("id", "ascending"), ("row", "ascending")])
            ids, rows = np.array(batch["id"]), np.array(batch["row"])
            fresh = np.ones(len(ids), bool)
            fresh[1:] = (ids[1:] != ids[:-1]) | (rows[1:] != rows[:-1])
            ids, rows = ids[fresh], rows[fresh]
            words = Words.of(batch["text"].filter(pa.array(fresh)).cast(pa.binary()).to_pylist())
            first, windows, _, route = _packed_runs(words, window, common)
            if not len(first):
                continue
            text_of = np.repeat(np.arange(len(words.counts)), words.counts)[first]
            strings = [words.text[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first + windows + window - 2].tolist())]
            # Rows are in order of id, so later equal strings hold only repeated windows: no text needed.
            seen: set[bytes] = set()
            for i, text in enumerate(strings):
                if text in seen:
                    strings[i] = None
                else:
                    seen.add(text)
            bucket = (route % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            packed = pa.record_batch([
                pa.array(ids[text_of[order]]), pa.array(rows[text_of[order]]),
                pa.array((first - offsets(words.counts)[text_of])[order].astype(np.int32)), pa.array(windows[order].astype(np.int32)),
                pa.array([strings[i] for i in order.tolist()], pa.binary()),
            ], schema=_PACKED)
            found, at = np.unique(bucket[order], return_index=True)
            payloads = []
            for a, b in zip(at, np.append(at[1:], len(order))):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, _PACKED, options=options) as writer:
                    writer.write_batch(packed.slice(a, b - a))
                payloads.append(sink.getvalue().to_pybytes())
            yield pa.record_batch({"bucket": pa.array(found), "packed": pa.array(payloads, pa.binary())})

    return pack


def _repeated_spans(window: int):
    """Sort a bucket's windows; return the word spans of those that also start earlier."""

    def spans(table: pa.Table) -> pa.Table:
        packed = pa.concat_tables([pa.ipc.open_stream(p).read_all() for p in table["packed"].to_pylist()])
        packed = packed.sort_by([("id", "ascending"), ("row", "ascending"), ("start", "ascending")]).combine_chunks()
        known = packed.filter(pc.is_null(packed["text"]))
        packed = packed.filter(pc.is_valid(packed["text"]))
        ids, rows, start, windows = (packed[c].to_numpy() for c in ("id", "row", "start", "windows"))
        fresh = np.ones(len(ids), bool)
        fresh[1:] = (ids[1:] != ids[:-1]) | (rows[1:] != rows[:-1]) | (start[1:] != start[:-1])
        ids, rows, start, windows = ids[fresh], rows[fresh], start[fresh], windows[fresh]
        words = Words.of(packed["text"].filter(pa.array(fresh)).to_pylist())
        string = np.repeat(np.arange(len(ids)), windows)
        inside = np.arange(len(string)) - np.repeat(offsets(windows), windows)
        at = offsets(words.counts)[string] + inside
        whole = sequence_hashes(words.hashes, window)[at]
        order = np.argsort(whole, kind="stable")
        same = whole[order][1:] == whole[order][:-1]
        shared = np.append(False, same) | np.append(same, False)
        repeated, seen = np.zeros(len(at), bool), set()
        candidates = order[shared[:len(order)]]
        for i, a, b in zip(candidates.tolist(), words.starts[at[candidates]].tolist(), words.ends[at[candidates] + window - 1].tolist()):
            text = words.text[a:b]
            if text in seen:
                repeated[i] = True
            else:
                seen.add(text)
        hit = np.flatnonzero(repeated)
        new = np.ones(len(hit), bool)
        new[1:] = (np.diff(hit) != 1) | (string[hit[1:]] != string[hit[:-1]])
        first = hit[new]
        last = hit[np.append(new[1:], True)] if len(hit) else hit
        return pa.table({
            "id": np.append(ids[string[first]], known["id"]),
            "row": np.append(rows[string[first]], known["row"]),
            "first": np.append(start[string[first]] + inside[first], known["start"]).astype(np.int32),
            "last": np.append(start[string[last]] + inside[last], known["start"].to_numpy() + known["windows"].to_numpy() - 1).astype(np.int32) + np.int32(window - 1),
        })

    return spans


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, kept_texts = [], [], []
        for text, spans in zip(batch["text"].cast(pa.binary()), batch["spans"]):
            words, spans = (text.as_py() or b"").split(), spans.as_py()
            n_words.append(len(words))
            if spans:
                keep = np.ones(len(words), bool)
                for span in spans:
                    keep[span["first"]:span["last"] + 1] = False
                words = [words[i] for i in np.flatnonzero(keep).tolist()]
            n_removed.append(n_words[-1] - len(words))
            kept_texts.append(b" ".join(words))
        yield pa.record_batch({
            "doc_id": batch["id"], "row": batch["row"], "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
            "kept_text": pa.array(kept_texts, pa.binary()).cast(pa.string()),
            "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in kept_texts]),
        })


def remove_repeated_passages(docs: DataFrame, window: int = 20, bucket_windows: int = BUCKET_WINDOWS, common_share: float = COMMON_SHARE) -> DataFrame:
    """Cut every word covered by a window of words that also starts earlier.

    Takes doc_id (long) and text; other columns are ignored.  Returns, per row,
    doc_id, n_words, n_removed, kept_text and kept_sha256.  A null text counts
    as empty.  A null doc_id counts as before all others.  Rows with the same
    doc_id and text are one document, whose windows do not repeat each other;
    rows with the same doc_id and different texts are ordered by a text hash.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), row_key("doc_id", "text").alias("row"), "text")
    common, total = _common_minimisers(docs, window, common_share)
    buckets = max(1, total // bucket_windows)
    spans = (docs.mapInArrow(_pack(window, common, buckets), "bucket long, packed binary")
             .groupBy("bucket").applyInArrow(_repeated_spans(window), "id long, row long, first int, last int")
             .groupBy("id", "row").agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    joined = docs.join(spans.hint("shuffle_hash"), ["id", "row"], "left").select("id", "row", "text", "spans")
    cut = joined.mapInArrow(_cut, "doc_id long, row long, n_words long, n_removed long, kept_text string, kept_sha256 string")
    return cut.select(F.nullif("doc_id", F.lit(-(1 << 63))).alias("doc_id"), "n_words", "n_removed", "kept_text", "kept_sha256")
