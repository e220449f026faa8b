"""Conversion of legacy ARC crawl archives to WARC, and a reader for the result.

An ARC file opens with a version block that names its header fields; each
record is a header line, the content of the length it declares, and a line
break.  Version 1 lines hold url, ip, date, type and length; version 2 adds
result code, checksum, location, offset and file name before the length.

The conversion gives each record a WARC id made from what it holds, its date in
WARC form and a SHA-256 of the payload.  Of records with equal payloads the
earliest stays a response; the others become revisits that refer to it.

Contents are bytes throughout: pages in any encoding and images come out as
they went in.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.sources.lake import stored

#: Header fields by ARC version.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "content_type", "length"),
    "2": ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
_RECORDS = "record_id string, url string, ip string, date string, content_type string, http binary, payload binary, digest string, length long"
_BREAK = "\r\n\r\n"


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def arc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of every record of one ARC file, its version block left out."""
    fields = ARC_FIELDS["1"]
    while line := stream.readline():
        if not line.strip():
            continue
        parts = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        content = stream.read(int(parts[-1]))
        if len(content) < int(parts[-1]):
            raise ValueError(f"ARC record cut short: {line[:200]!r}")
        if line.startswith(b"filedesc:"):
            fields = ARC_FIELDS[content.split(b" ", 1)[0].decode()]
            continue
        if len(parts) != len(fields):
            raise ValueError(f"ARC header line with {len(parts)} fields instead of {len(fields)}: {line[:200]!r}")
        yield dict(zip(fields, parts)), content


def _parse(with_payload: bool):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows: list[tuple] = []
                for header, block in arc_records(_opened(content.as_py())):
                    http, found, payload = block.partition(_BREAK.encode()) if block.startswith(b"HTTP/") else (b"", b"", block)
                    digest = hashlib.sha256(payload).hexdigest()
                    made = uuid.uuid5(_NAMESPACE, " ".join((header["url"], header["date"], hashlib.sha256(http).hexdigest(), digest)))
                    rows.append((f"<urn:uuid:{made}>", header["url"], header["ip"], header["date"], header["content_type"], http,
                                 payload if with_payload else None, digest, len(payload)))
                    if len(rows) == 1000:
                        yield _record_batch(rows)
                        rows = []
                yield _record_batch(rows)

    return parse


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    names, types = zip(*(pair.split() for pair in _RECORDS.split(", ")))
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.record_batch([pa.array(c, kinds[t]) for t, c in zip(types, columns)], names=names)


def convert_arcs(spark: SparkSession, arcs: str, warcs: str, least_bytes: int = 100, order: Column | None = None) -> None:
    """Convert all ARC files in folder `arcs`, plain or gzipped, to gzipped WARC files in new folder `warcs`.

    Payloads under `least_bytes` are never revisits.  Of equal payloads the
    record with the earliest date stays a response, or the one least by
    `order` (over url, ip, date, content_type and http); ties go to the
    smallest record id.  Equal records (same url, date, headers and payload)
    share an id and all stay.  Without files the new folder holds no record.
    A file is read as a whole by one task, as ARC files are of limited size.
    """
    files = spark.read.format("binaryFile").load(arcs).select("content")
    # Revisits are found on rows without payloads; the payloads then meet them by record id, however many are equal.
    narrow = files.mapInArrow(_parse(False), _RECORDS).where(F.col("length") >= least_bytes).select(
        "digest", F.struct((F.col("date") if order is None else order).alias("order"), "record_id", "url", "date").alias("record"))
    narrow = stored(narrow, "arc-records", compression="zstd")  # used twice below, while parsing is costly
    first = narrow.groupBy("digest").agg(F.min("record").alias("first"), F.count("*").alias("records")).where("records > 1")
    revisits = narrow.join(first, "digest").where("record.record_id != first.record_id").select("record.record_id", "first").dropDuplicates(["record_id"])
    records = files.mapInArrow(_parse(True), _RECORDS).join(revisits.hint("shuffle_hash"), "record_id", "left")
    revisit = F.isnotnull("first")

    def date(column: str):
        return F.regexp_replace(column, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")

    is_http, nothing = F.octet_length("http") > 0, F.lit(b"")
    block = F.concat(F.when(is_http, F.concat("http", F.lit(_BREAK.encode()))).otherwise(nothing), F.when(revisit, nothing).otherwise(F.col("payload")))
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").when(is_http, "response").otherwise("resource")),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"), F.concat(F.lit("WARC-Date: "), date("date")),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), "first.record_id",
                                 F.lit("\r\nWARC-Refers-To-Target-URI: "), "first.url", F.lit("\r\nWARC-Refers-To-Date: "), date("first.date"))),
        F.concat(F.lit("Content-Type: "), F.when(is_http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    ]
    # Spark's text writer ends each record with the two line breaks that WARC asks for.
    # A string made from bytes keeps them, so it writes them unchanged.
    head = F.encode(F.concat(F.concat_ws("\r\n", *lines), F.lit(_BREAK)), "UTF-8")
    text = records.withColumn("block", block).select(F.concat(head, "block").cast("string").alias("value"))
    text.write.option("lineSep", _BREAK).option("compression", "gzip").text(warcs)


def warc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields (lower case) and block of every record of one WARC file."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not re.match(rb"WARC/\d", line):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for fields, block in warc_records(_opened(content.as_py())):
                http, _, payload = block.partition(_BREAK.encode()) if block.startswith(b"HTTP/") else (b"", b"", block)
                digest = fields.get("warc-payload-digest", "").partition(":")[2]
                if fields["warc-type"] != "revisit" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
                rows.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"), digest, http.decode("utf-8", "replace"),
                             None if fields["warc-type"] == "revisit" else len(payload)))
            names = ("record_id", "record_type", "refers_to", "digest", "http", "length")
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.record_batch([pa.array(c, pa.int64() if n == "length" else pa.string()) for n, c in zip(names, columns)], names=names)


def read_warcs(spark: SparkSession, warcs: str) -> DataFrame:
    """Records of all WARC files in a folder, their payloads checked against their digests.

    Returns record_id, record_type, refers_to, digest, http (the response's
    header lines) and length of the payload, null for revisits, which hold none.
    """
    return spark.read.format("binaryFile").load(warcs).select("content").mapInArrow(
        _read, "record_id string, record_type string, refers_to string, digest string, http string, length long")
