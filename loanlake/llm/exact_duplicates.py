"""Exact duplicates by Grace hash partitioning and full comparison of contents.

Spark deals the texts to partitions by hash.  A task that receives more text
than fits its limit deals it on to spill files by further hash bits, and those
again if need be, until each holds few enough texts for one hash table (a dict:
open addressing, keys compared by their whole content).  Copies that meet in
one batch are merged before the shuffle, so a text that makes up much of the
corpus reaches its partition a few times per task only.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.shared import unused_name

#: Bytes of distinct text that one hash table may hold.
TABLE_BYTES = 64 << 20
#: Spill files at each level of partitioning.
FAN_OUT = 16
#: Below this many levels texts are no longer split: only equal hashes are left together.
MAX_LEVEL = 12
_SCHEMA = pa.schema([("text", pa.binary()), ("digest", pa.binary()), ("keep_id", pa.int64()), ("keep_rows", pa.int64()), ("group_size", pa.int64())])


def _merge(table: dict, text: bytes, digest: bytes, keep_id: int | None, keep_rows: int, size: int) -> int:
    """Count a text in; return the bytes that the table has grown by."""
    entry = table.get(text)
    if entry is None:
        table[text] = [digest, keep_id, keep_rows, size]
        return len(text) + 200
    if keep_id == entry[1]:
        entry[2] += keep_rows
    elif keep_id is not None and (entry[1] is None or keep_id > entry[1]):
        entry[1:3] = keep_id, keep_rows
    entry[3] += size
    return 0


def _batch(table: dict) -> pa.RecordBatch:
    rows = [(text, *entry) for text, entry in table.items()]
    return pa.record_batch([pa.array(column, kind.type) for column, kind in zip(zip(*rows) if rows else [[]] * len(_SCHEMA), _SCHEMA)], schema=_SCHEMA)


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the copies inside each batch before they are dealt out."""
    for batch in batches:
        table: dict = {}
        for text, doc_id in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["doc_id"].to_pylist()):
            text = text or b""
            _merge(table, text, hashlib.sha256(text).digest(), doc_id, 1, 1)
        yield _batch(table)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in _SCHEMA.names))


def grace_merge(batches: Iterable[pa.RecordBatch], limit: int, folder: str, level: int = 0) -> Iterator[dict]:
    """Tables of distinct texts, each within `limit` bytes, over spill files in `folder` if needed."""
    table, size, rows = {}, 0, _rows(batches)
    for row in rows:
        size += _merge(table, *row)
        if size > limit and level < MAX_LEVEL:
            break
    else:
        yield table
        return
    files = [tempfile.TemporaryFile(dir=folder) for _ in range(FAN_OUT)]
    writers = [pa.ipc.new_stream(f, _SCHEMA) for f in files]

    def spill(parts: dict) -> None:
        dealt: list[dict] = [{} for _ in files]
        for text, entry in parts.items():
            # Each level takes another byte of the digest.
            dealt[entry[0][-1 - level] % FAN_OUT][text] = entry
        for writer, part in zip(writers, dealt):
            writer.write_batch(_batch(part))

    spill(table)
    table, size = {}, 0
    for row in rows:
        size += _merge(table, *row)
        if size > limit // 4:
            spill(table)
            table, size = {}, 0
    spill(table)
    del table
    for writer, file in zip(writers, files):
        writer.close()
        file.seek(0)
        with file:
            yield from grace_merge(pa.ipc.open_stream(file), limit, folder, level + 1)


def _merge_partition(limit: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.TemporaryDirectory() as folder:
            for table in grace_merge(batches, limit, folder):
                yield _batch(table).select(_SCHEMA.names[1:])

    return merge


def _groups(docs: DataFrame, table_bytes: int) -> DataFrame:
    """(text_sha256, keep_id, keep_rows, group_size) of every distinct text; keep_rows rows hold both it and keep_id."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    merged = "digest binary, keep_id long, keep_rows long, group_size long"
    return (docs.mapInArrow(_merge_batches, f"text binary, {merged}").repartition(F.col("digest"))
            .mapInArrow(_merge_partition(table_bytes), merged)
            .select(F.lower(F.hex("digest")).alias("text_sha256"), "keep_id", "keep_rows", "group_size"))


def _digest() -> Column:
    return F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)


def exact_duplicate_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Find rows with identical texts; of each group the row with the largest doc_id stays.

    Takes doc_id (long) and text; other columns are ignored.  Returns, per row,
    doc_id, keep_id, group_size, kept (doc_id = keep_id) and text_sha256.  A
    null text counts as empty.  A null doc_id stays only if its whole group has
    none.  Rows that repeat both doc_id and text have the same result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _digest().alias("text_sha256"))
    return rows.join(_groups(docs, table_bytes), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def distinct_documents(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The documents with one row per text, that of the largest doc_id, and all their columns.

    A null text counts as empty, so of all empty texts one row stays.
    """
    copies = unused_name(docs, "copies_of")
    groups = _groups(docs, table_bytes).select(F.struct("text_sha256", "keep_id", "keep_rows").alias(copies))
    stays = (_digest() == F.col(f"{copies}.text_sha256")) & F.col("doc_id").eqNullSafe(F.col(f"{copies}.keep_id"))
    kept = docs.join(groups.hint("shuffle_hash"), stays)
    # Rows that repeat both id and text are few; only they need a comparison with each other.
    repeated = kept.where(F.col(f"{copies}.keep_rows") > 1).dropDuplicates([copies])
    return kept.where(F.col(f"{copies}.keep_rows") == 1).union(repeated).select(*[docs[name] for name in docs.columns])
