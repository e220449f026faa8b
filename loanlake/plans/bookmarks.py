"""Load bookmarks: the newest file time each feed's load has read.

A bookmark is a file-time marker, not an event-time watermark: a file is new
when its modification time is strictly after the bookmark, whatever the
business dates inside it.  The bookmark table holds one row per load process.

The bookmark moves only after the batch write has committed, and only to the
newest file time actually read (never to the wall clock, never backwards), so
a file landing during a load is picked up by the next one and a load that
dies before moving it can run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ..schemas import CUSTOMER_PROCESS, DRIVER_PROCESS, FILE_MODIFIED, INPUT_FILE, LOAN_PROCESS
from ..sources.lake import Lake

PROCESSES = [CUSTOMER_PROCESS, DRIVER_PROCESS, LOAN_PROCESS]
EPOCH = dt.datetime(1970, 1, 1)
BOOKMARK_SCHEMA = StructType([
    StructField("process_name", StringType(), True),
    StructField("watermark_time", TimestampType(), True),
])


def normalize_bookmarks(df: DataFrame) -> DataFrame:
    return df.select("process_name", F.col("watermark_time").cast("timestamp").alias("watermark_time"))


def setup_bookmarks(spark: SparkSession, existing: DataFrame | None,
                    processes: Iterable[str] = PROCESSES, start: dt.datetime = EPOCH) -> DataFrame:
    """Bookmark rows after setup: existing rows kept, missing processes at ``start``.

    Names match exactly.  Running setup on its own output changes nothing.
    """
    seeds = spark.createDataFrame([(p, start) for p in processes], BOOKMARK_SCHEMA)
    if existing is None:
        return seeds
    existing = normalize_bookmarks(existing)
    missing = seeds.join(existing.select("process_name"), "process_name", "left_anti")
    return existing.unionByName(missing)


def bookmark_of(bookmarks: DataFrame, process: str):
    """The process's bookmark as a lazy scalar Column (NULL when it has no row)."""
    return (bookmarks.where(F.col("process_name") == F.lit(process))
                     .agg(F.max("watermark_time").alias("w")).scalar())


def pending_lines(lines: DataFrame, bookmarks: DataFrame, process: str) -> DataFrame:
    """Lines of files strictly newer than the process's bookmark (all when it has none)."""
    b = bookmark_of(bookmarks, process)
    return lines.where(F.coalesce(F.col(FILE_MODIFIED) > b, F.lit(True)))


def pending_summary(feeds: Mapping[str, DataFrame], bookmarks: DataFrame) -> DataFrame:
    """Per process: pending rows and files and the newest pending file time."""
    parts = []
    for process, lines in feeds.items():
        pend = pending_lines(lines, bookmarks, process)
        parts.append(pend.agg(
            F.count(F.lit(1)).alias("pending_rows"),
            F.count_distinct(INPUT_FILE).alias("pending_files"),
            F.max(FILE_MODIFIED).alias("newest_file_time"),
        ).select(F.lit(process).alias("process_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def advanced_bookmarks(feeds: Mapping[str, DataFrame], bookmarks: DataFrame) -> DataFrame:
    """Bookmark rows after loading every pending file.

    Each listed process moves to the newest pending file time, or keeps its
    bookmark when nothing is pending; it never moves backwards.  Rows of
    other processes are returned unchanged.
    """
    bookmarks = normalize_bookmarks(bookmarks)
    newest = pending_summary(feeds, bookmarks).select("process_name", "newest_file_time")
    current = newest.join(bookmarks, "process_name", "left")
    moved = current.select(
        "process_name",
        F.greatest(F.col("watermark_time"), F.col("newest_file_time")).alias("watermark_time"),
    )
    others = bookmarks.join(newest.select("process_name"), "process_name", "left_anti")
    return moved.unionByName(others)


class Bookmarks:
    """The bookmark table of a table store.

    The table holds one row per load process, so it is read once into the
    driver and kept there until this object changes it.
    """

    def __init__(self, lake: Lake, table: str = "load_watermarks"):
        self.lake = lake
        self.table = table
        self._values: dict[str, dt.datetime | None] | None = None

    def setup(self, processes: Iterable[str] = PROCESSES, start: dt.datetime = EPOCH,
              seed: DataFrame | None = None) -> DataFrame:
        """Create the table if missing and add missing processes; idempotent.

        ``seed`` gives starting rows for a new table (for instance bookmarks
        carried over from another store).
        """
        spark = self.lake.spark
        stored = self.lake.exists(self.table)
        if stored:
            known = self.values()
            missing = [p for p in processes if p not in known]
            if missing:
                rows = setup_bookmarks(spark, self.frame(), missing, start)
                self._write(rows)
        else:
            self._write(setup_bookmarks(spark, seed, processes, start))
        return self.frame()

    def _write(self, rows: DataFrame) -> None:
        self.lake.overwrite(self.table, rows)
        self._values = None

    def frame(self) -> DataFrame:
        return normalize_bookmarks(self.lake.read(self.table))

    def values(self) -> dict[str, dt.datetime | None]:
        """All bookmarks, process name to time (a handful of rows, collected once)."""
        if self._values is None:
            self._values = {r.process_name: r.watermark_time for r in self.frame().collect()}
        return self._values

    def get(self, process: str) -> dt.datetime | None:
        """The process's bookmark, or None when it has no row."""
        return self.values().get(process)

    def advance(self, process: str, newest: dt.datetime) -> None:
        """Move ``process`` to ``newest`` unless it already is there or later."""
        old = self.get(process)
        if old is not None and old >= newest:
            return
        spark = self.lake.spark
        moved = spark.createDataFrame([(process, newest)], BOOKMARK_SCHEMA)
        rest = self.frame().where(F.col("process_name") != process)
        self._write(rest.unionByName(moved))
