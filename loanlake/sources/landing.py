"""Landing: copy source lines into a landing folder, each source file once.

A landing run takes source lines with their lineage (``input_file``,
``file_modified``), drops the lines of files already landed and writes the rest
as one new batch.  Batches are partitioned by landing month and by batch name
and written with dynamic partition overwrite, so a rerun of a failed landing
replaces its own partial output and never touches earlier batches.

The files of each batch are recorded in a small table beside the landing
folder once the batch is written, so a later run need not read all landed
lines to know them.  A batch whose run died before that is read itself.

Two formats are supported:

* ``csv``: the landing format of the feeds - a header line, every field
  quoted, backslash as the escape character, blanks preserved.  NULL and the
  empty string are both written as ``""`` and both read back as NULL.
* ``parquet``: an exact copy, used by the end-to-end load for its own
  landing zone.

Either way the lineage travels with the lines (``source_file``,
``source_modified``), so a later load orders versions by the source file's
time, not by the time the copy was made.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..schemas import FILE_MODIFIED, INPUT_FILE, text_schema
from .feeds import CSV_OPTIONS
from .lake import CODEC, partitions_side_by_side

LANDING_MONTH = "landing_month"
LANDING_BATCH = "landing_batch"
SOURCE_FILE = "source_file"
SOURCE_MODIFIED = "source_modified"
# Bytes of distinct values an open Parquet file keeps per column: enough for dates, paths and currencies,
# while ids and amounts hardly repeat.
DICTIONARY_BYTES = 64 * 1024


def _fs_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def _landed(spark: SparkSession, folder: str, columns: list[str], fmt: str) -> DataFrame | None:
    """All landed lines with every column they were written with, or None if there are none."""
    if not _fs_exists(spark, folder):
        return None
    if fmt == "csv":
        schema = text_schema(columns + [SOURCE_FILE, SOURCE_MODIFIED])
        return (spark.read.schema(schema).options(**CSV_OPTIONS)
                .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
                .option("basePath", folder).csv(folder))
    return spark.read.parquet(folder)


def _record_of(folder: str) -> str:
    return f"{folder.rstrip('/')}_files"


def _landed_files(spark: SparkSession, folder: str, columns: list[str], fmt: str) -> DataFrame | None:
    """Paths of the source files landed so far (input_file), or None if there are none."""
    landed = _landed(spark, folder, columns, fmt)
    if landed is None:
        return None
    files = landed.select(F.col(SOURCE_FILE).alias(INPUT_FILE), LANDING_BATCH)
    if _fs_exists(spark, _record_of(folder)):
        recorded = spark.read.schema(text_schema([INPUT_FILE, LANDING_BATCH])).parquet(_record_of(folder))
        # One name per landing run; the filter prunes their folders.
        names = [r[0] for r in recorded.select(LANDING_BATCH).distinct().collect()]
        files = recorded.union(files.where(~F.col(LANDING_BATCH).isin(names)))
    return files.select(INPUT_FILE).distinct()


def _record_files(files: DataFrame, folder: str, batch: str) -> None:
    (files.select(INPUT_FILE, F.lit(batch).alias(LANDING_BATCH)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(LANDING_BATCH).parquet(_record_of(folder)))


def read_landing(spark: SparkSession, folder: str, columns: list[str], fmt: str = "parquet",
                 modified_after: dt.datetime | None = None) -> DataFrame | None:
    """Landed lines (feed columns, input_file, file_modified) of a landing folder, or None if empty.

    ``modified_after`` keeps the lines of files modified strictly later; it
    also prunes the landing months before it, so an incremental load lists
    and reads only recent partitions.
    """
    df = _landed(spark, folder, columns, fmt)
    if df is None:
        return None
    if modified_after is not None:
        after = F.lit(modified_after).cast("timestamp")
        df = df.where((F.col(LANDING_MONTH) >= F.trunc(F.to_date(after), "month"))
                      & (F.col(SOURCE_MODIFIED).cast("timestamp") > after))
    return df.select(
        *columns,
        F.col(SOURCE_FILE).alias(INPUT_FILE),
        F.col(SOURCE_MODIFIED).cast("timestamp").alias(FILE_MODIFIED),
    )


def land_new_files(spark: SparkSession, lines: DataFrame, folder: str, columns: list[str],
                   fmt: str = "parquet") -> DataFrame:
    """Land the lines of source files not landed before; returns the lines of this run.

    ``lines`` carries the feed columns plus ``input_file`` and
    ``file_modified``.  The returned DataFrame has the feed columns (as
    given) and ``source_file``; it is empty when every file was landed before.
    """
    files = lines.select(INPUT_FILE, FILE_MODIFIED).distinct()
    landed = _landed_files(spark, folder, columns, fmt)
    if landed is not None:
        files = files.join(landed, INPUT_FILE, "left_anti")
    # Fix the set of new files before writing: once the batch is written the
    # anti-join above would find nothing new.  The list is checkpointed (and
    # broadcast when small), so selecting the new files' lines does not
    # shuffle the lines.
    files = broadcast_if_small(files)
    newest, files_key = files.agg(F.max(FILE_MODIFIED), F.bit_xor(F.xxhash64(INPUT_FILE, FILE_MODIFIED))).first()
    batch = lines.join(files.select(INPUT_FILE), INPUT_FILE, "left_semi").select(
        *columns,
        F.col(INPUT_FILE).alias(SOURCE_FILE),
        F.col(FILE_MODIFIED).alias(SOURCE_MODIFIED),
    )
    if newest is None:
        return batch.select(*columns, SOURCE_FILE)
    # The name also depends on which files these are: files of equal times that
    # arrive in different runs never share a batch, while a retry of the same
    # files replaces its own partial output.
    name = f"upto-{newest:%Y%m%dT%H%M%S%f}-{files_key & (1 << 64) - 1:016x}"
    out = (batch.withColumn(LANDING_MONTH, F.trunc(F.to_date(SOURCE_MODIFIED), "month"))
                .withColumn(LANDING_BATCH, F.lit(name)))
    writer = (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(LANDING_MONTH, LANDING_BATCH))
    with partitions_side_by_side(out):
        if fmt == "csv":
            (writer.options(**CSV_OPTIONS).option("quoteAll", "true")
             .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
             .csv(folder))
        else:
            writer.option("compression", CODEC).option("parquet.dictionary.page.size", DICTIONARY_BYTES).parquet(folder)
    _record_files(files, folder, name)
    return batch.select(*columns, SOURCE_FILE)
