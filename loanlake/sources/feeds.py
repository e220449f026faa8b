"""Landed feeds: lines of text with the file they came from.

Every load in this library starts from *landed lines*: a DataFrame with the
feed's text columns plus ``input_file`` (the file path) and ``file_modified``
(the file's modification time).  Two sources produce that shape:

* ``read_feed_table`` reads a feed already kept as a table of landed lines
  (the form the loads are tested and benchmarked on);
* ``read_landed_csv`` reads a folder of landed CSV files and takes the
  lineage from Spark's hidden ``_metadata`` column, so the file path and time
  come from the file system itself.

``new_lines`` keeps the lines of files modified strictly after a bookmark.
On a CSV folder the same filter is given to the reader as ``modifiedAfter``,
which prunes whole files while listing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import FEED_COLUMNS, FILE_MODIFIED, INPUT_FILE, text_schema

# Landed CSV layout: header line, comma, double quote, backslash escape.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "mode": "PERMISSIVE",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table kept as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_feed_table(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Landed lines of ``feed`` (customer_feed, driver_feed or loan_feed)."""
    # File times are normalised to Spark's session-zoned TIMESTAMP, the type
    # the file system's own modification times have when read from _metadata.
    return read_table(spark, tables_dir, feed).select(
        *FEED_COLUMNS[feed], INPUT_FILE, F.col(FILE_MODIFIED).cast("timestamp").alias(FILE_MODIFIED))


def read_landed_csv(
    spark: SparkSession,
    folder: str,
    columns: list[str],
    *,
    modified_after: dt.datetime | None = None,
    path_glob: str | None = None,
    recursive: bool = True,
) -> DataFrame:
    """Landed lines from a folder of CSV files, every field as text.

    The declared schema binds by position and no partition discovery is done
    (``recursiveFileLookup``), so any file layout under ``folder`` reads the
    same way.  ``modified_after`` keeps only files modified strictly later.
    """
    reader = spark.read.schema(text_schema(columns)).options(**CSV_OPTIONS)
    reader = reader.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if modified_after is not None:
        # A naive datetime is in the system's zone; Spark would read it in the session's.
        utc = modified_after.astimezone(dt.timezone.utc)
        reader = reader.option("timeZone", "UTC").option("modifiedAfter", utc.strftime("%Y-%m-%dT%H:%M:%S.%f"))
    df = reader.csv(folder)
    return df.select(
        *columns,
        F.col("_metadata.file_path").alias(INPUT_FILE),
        F.col("_metadata.file_modification_time").alias(FILE_MODIFIED),
    )


def read_typed_csv(spark: SparkSession, folder: str, ddl: str, *, recursive: bool = True,
                   path_glob: str | None = None) -> DataFrame:
    """Landed CSV read with a declared, typed schema, plus ``InputFile``.

    The schema binds by position whatever the header says; a field that does
    not parse as its type becomes NULL, a short line is padded with NULLs and
    extra fields are dropped (Spark's permissive CSV mode).
    """
    reader = spark.read.schema(ddl).options(**CSV_OPTIONS).option("enforceSchema", "true")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    df = reader.csv(folder)
    return df.select("*", F.col("_metadata.file_path").alias("InputFile"))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files inferring column types from the data (for exploration only)."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)


def new_lines(lines: DataFrame, bookmark: Column | dt.datetime | None) -> DataFrame:
    """Lines of files modified strictly after ``bookmark`` (all lines when it is None)."""
    if bookmark is None:
        return lines
    b = bookmark if isinstance(bookmark, Column) else F.lit(bookmark).cast("timestamp")
    # A NULL bookmark (no row for the feed) takes every line.
    return lines.where(F.coalesce(F.col(FILE_MODIFIED) > b, F.lit(True)))
