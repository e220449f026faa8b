"""Packing tokenised documents into full training sequences.

The lengths decide the packing, and there are no more distinct lengths than
tokens in a sequence.  So the plan is made from the number of pieces of each
length, however many pieces there are: for each length, longest first, one, two
or three other lengths that fill its gap exactly are looked up and used as
often as there are pieces; gaps that nothing fills exactly take the best fit.
The pieces then find their places by their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.llm.shared import slices
from loanlake.sources.lake import stored
from loanlake.llm.tokens import shared_encoder, word_ids

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


def _cut(definition: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = shared_encoder(definition), TaskContext.get().partitionId(), Counter()
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), word_ids(encoder, batch["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            names = ("doc_id", "piece", "start", "length", "ids_crc32", "task", "place")
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return cut


def _pair(free: np.ndarray, gap: int) -> tuple[int, ...]:
    """Two available lengths with the sum `gap`, the longest possible first."""
    longer = np.arange(gap - 1, (gap - 1) // 2, -1)
    found = longer[(free[longer] > 0) & (free[gap - longer] > (longer * 2 == gap))]
    return (int(found[0]), gap - int(found[0])) if len(found) else ()


def _exact(free: np.ndarray, gap: int) -> tuple[int, ...]:
    """One, two or three available lengths with the sum `gap`."""
    if free[gap]:
        return (gap,)
    if pair := _pair(free, gap):
        return pair
    for length in np.flatnonzero(free[:gap])[::-1].tolist():
        free[length] -= 1
        pair = _pair(free, gap - length)
        free[length] += 1
        if pair:
            return (length, *pair)
    return ()


def pack_lengths(counts: np.ndarray, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Sequences as (times, [(length, repeats), ...]) that use every piece.

    counts[n] is the number of pieces of length n, up to n = capacity.
    """
    free, plan = counts.astype(np.int64).copy(), []
    for length in range(capacity, 0, -1):
        while free[length]:
            free[length] -= 1
            used, gap = Counter({length: 1}), capacity - length
            while gap:
                if exact := _exact(free, gap):
                    used.update(exact)
                    for n in exact:
                        free[n] -= 1
                    break
                fits = np.flatnonzero(free[:gap + 1])
                if not len(fits):
                    break
                best = int(fits[-1])
                repeats = min(int(free[best]), gap // best)
                used[best] += repeats
                free[best] -= repeats
                gap -= repeats * best
            # The same sequence again, as often as the pieces last.
            more = min(int(free[n]) // k for n, k in used.items())
            for n, k in used.items():
                free[n] -= more * k
            plan.append((1 + more, list(used.items())))
    return plan


def _places(plan: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, repeats, offset), sorted by length and rank."""
    rank, sequence, rows = Counter(), 0, []
    for times, lengths in plan:
        offset = 0
        for length, repeats in lengths:
            rows.append((length, rank[length], sequence, repeats, offset))
            rank[length] += times * repeats
            offset += length * repeats
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _place(places: np.ndarray):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, sequences, repeats, starts = places.T
        keys = lengths * (1 << 48) + firsts
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            at = np.searchsorted(keys, length * (1 << 48) + rank, "right") - 1
            within = rank - firsts[at]
            columns = {name: batch[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
            yield pa.record_batch(columns | {
                "sequence_id": pa.array(sequences[at] + within // repeats[at]),
                "offset": pa.array(starts[at] + within % repeats[at] * length)})

    return place


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens.

    Takes doc_id (long) and text; other columns are ignored.  `tokenizer_file`
    is a tokenizer that drops white space, read on the Spark driver.  A
    document is its ids and `end_id`; a null text is empty and so `end_id`
    alone.  Only longer documents are cut, into pieces of `capacity`.  Returns,
    per piece, doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Repeated rows are packed each time.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    pieces = stored(docs.mapInArrow(_cut(definition, capacity, end_id), _PIECES), "pieces")
    per_task = stored(pieces.groupBy("length", "task").count(), "lengths")
    # At most `capacity` rows reach the driver.
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("count").alias("count")).collect():
        counts[row["length"]] = row["count"]
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("place"))
    return ranked.mapInArrow(_place(_places(pack_lengths(counts, capacity))),
                             "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
