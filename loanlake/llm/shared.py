"""Helpers shared by the text operators: row keys, words as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that one numpy pass works on; bounds a Python worker's memory.
SLICE_BYTES = 4 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def row_key(*columns: str) -> Column:
    """64-bit key of a row's content, so repeated ids with different texts stay apart."""
    return F.xxhash64(*columns)


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, or what it takes to tell it from the table's own columns."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the column's text in each piece is at most `limit` bytes, or one row."""
    for batch in batches:
        lengths = np.array(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
        ends = np.cumsum(lengths)
        first = 0
        while first < len(ends):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that their order is random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
    up, down = np.full(size, _STEP), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@dataclass
class Words:
    """All words of some texts in order, joined by single spaces into one byte string."""

    text: bytes
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes | None], lower: bool = False) -> Words:
        """Words are runs of bytes other than ASCII white space; `lower` folds A-Z only."""
        split = [(t.lower() if lower else t).split() if t else [] for t in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        text = b" ".join([b" ".join(words) for words in split if words])
        data = np.frombuffer(text, np.uint8)
        gaps = np.flatnonzero(data == 32)
        starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
        if not text:
            starts = ends = np.zeros(0, np.int64)
        return cls(text, counts, starts, ends, _word_hashes(data, starts, ends))

    def between(self, first: int, last: int) -> bytes:
        """The text of words first to last, both included."""
        return self.text[self.starts[first]:self.ends[last]]


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + (1 << 18), "right")))
        chunk = data[base:ends[last - 1]]
        up, down = _powers(1 << max(18, int(len(chunk)).bit_length()))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[chunk] * up[:len(chunk)])])
        at = starts[first:last] - base
        out[first:last] = (sums[ends[first:last] - base] - sums[at]) * down[at]
        first = last
    return mix(out)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive values, by doubling."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, power, size = None, 0, hashes, 1
    while True:
        if length & size:
            part = power[done:done + n]
            out = part.copy() if out is None else out * _power_of(size) + part
            done += size
        if done == length:
            return mix(out)
        power = power[:-size] * _power_of(size) + power[size:]
        size *= 2


def _power_of(size: int) -> np.uint64:
    return np.uint64(pow(int(_STEP), size, 1 << 64))


def offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts."""
    return np.cumsum(counts) - counts


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values as Spark's longs."""
    return values.view(np.int64)
