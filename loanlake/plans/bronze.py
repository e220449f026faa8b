"""Bronze: landed lines typed and kept with their source file.

Bronze keeps every landed value as the feed gives it, except that numeric
fields are typed: an int field holds an optional sign and digits in 32-bit
range, a double field a decimal or exponent literal, NaN or Infinity; anything
else (including blank-padded numbers) becomes NULL.  Text is not trimmed.

Loads are incremental by file: only files newer than the feed's bookmark are
read.  Credit-risk and loan lines are appended (repeats kept; loans have no
id), customer lines are upserted on the raw id text.  Every load is safe to
rerun or retry: an append goes into a batch partition named for the bookmark
it started from, so a retry replaces its own output, and an upsert keeps the
latest version per key, so a replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import double_text, int_text
from ..operators.merge import merge_latest
from ..schemas import (
    CUSTOMER_FEED,
    FILE_MODIFIED,
    FILE_TIME,
    INPUT_FILE,
)
from ..sources.feeds import new_lines
from ..sources.lake import Lake
from .bookmarks import Bookmarks


def _lineage() -> list:
    return [F.col(INPUT_FILE).alias("InputFile"), F.col(FILE_MODIFIED).alias(FILE_TIME)]


def type_loan_lines(lines: DataFrame) -> DataFrame:
    """Bronze loan rows (plus FileModified) from landed loan lines."""
    return lines.select(
        "date", "customerId",
        int_text("paymentPeriod").alias("paymentPeriod"),
        double_text("loanAmount").alias("loanAmount"),
        "currencyType", "evaluationChannel",
        double_text("interest_rate").alias("interest_rate"),
        *_lineage(),
    )


def type_driver_lines(lines: DataFrame) -> DataFrame:
    """Bronze credit-risk rows (plus FileModified) from landed snapshot lines."""
    return lines.select(
        "date", "customerId",
        int_text("monthly_salary").alias("monthly_salary"),
        int_text("health_score").alias("health_score"),
        double_text("current_debt").alias("current_debt"),
        "category",
        *_lineage(),
    )


def type_customer_lines(lines: DataFrame) -> DataFrame:
    """Bronze customer rows (plus FileModified): every field stays text."""
    return lines.select(*CUSTOMER_FEED, *_lineage())


# Version order of a customer line: file time, file path, then the values.
CUSTOMER_LINE_ORDER = [FILE_TIME, "InputFile", *CUSTOMER_FEED[1:]]


def latest_customer_lines(bronze_rows: DataFrame) -> DataFrame:
    """One bronze customer row per raw id text (NULL one key), latest version."""
    return merge_latest(None, bronze_rows, ["customerId"], CUSTOMER_LINE_ORDER)


@dataclass
class LoadResult:
    """Outcome of one incremental load."""

    process: str
    table: str
    bookmark_before: dt.datetime | None
    bookmark_after: dt.datetime | None
    rows_read: int
    batch: str | None

    @property
    def loaded(self) -> bool:
        return self.rows_read > 0


def batch_name(bookmark: dt.datetime | None) -> str:
    """Batch partition name: the bookmark the load started from."""
    return "after-" + ("start" if bookmark is None else bookmark.strftime("%Y%m%dT%H%M%S%f"))


class IncrementalLoad:
    """One feed's bronze load: read the bookmark, read new files, write, advance.

    The steps are separate methods so that a caller (or a test) can stop
    between the write and the bookmark update, as a crash would.

    An append reads the new files once: the batch is written first, and the
    row count and newest file time come afterwards from the written Parquet
    partition (one narrow column).  An empty batch is detected by reading a
    single row, and then nothing is written.
    """

    def __init__(self, lake: Lake, bookmarks: Bookmarks, lines: DataFrame, process: str, table: str,
                 typer: Callable[[DataFrame], DataFrame], upsert_keys: list[str] | None = None,
                 upsert_order: list[str] | None = None):
        self.lake = lake
        self.bookmarks = bookmarks
        self.process = process
        self.table = table
        self.typer = typer
        self.upsert_keys = upsert_keys
        self.upsert_order = upsert_order
        self.before = bookmarks.get(process)
        self.batch = new_lines(lines, self.before) if self.before is not None else lines
        self.name = batch_name(self.before)
        self.rows = 0
        self.newest: dt.datetime | None = None

    def write(self) -> None:
        """Write the batch (nothing when there is no new file)."""
        if self.batch.isEmpty():
            return
        typed = self.typer(self.batch)
        if self.upsert_keys is None:
            self.lake.append_batch(self.table, typed, self.name)
            written = self.lake.read_batch(self.table, self.name)
        else:
            target = self.lake.read(self.table) if self.lake.exists(self.table) else None
            self.lake.overwrite(self.table, merge_latest(target, typed, self.upsert_keys, self.upsert_order))
            # Every key of a newer file takes that file's line, so the new
            # versions are exactly the rows from files after the bookmark.
            written = new_lines(self.lake.read(self.table).withColumnRenamed(FILE_TIME, FILE_MODIFIED),
                                self.before).withColumnRenamed(FILE_MODIFIED, FILE_TIME)
        stats = written.agg(F.count(F.lit(1)).alias("n"), F.max(FILE_TIME).alias("newest")).first()
        self.rows, self.newest = int(stats["n"]), stats["newest"]

    def commit(self) -> LoadResult:
        """Advance the bookmark to the newest file time read."""
        if self.rows:
            self.bookmarks.advance(self.process, self.newest)
        return LoadResult(self.process, self.table, self.before, self.bookmarks.get(self.process),
                          self.rows, self.name if self.rows else None)

    def run(self) -> LoadResult:
        self.write()
        return self.commit()


def loan_load(lake: Lake, bookmarks: Bookmarks, lines: DataFrame, process: str,
              table: str = "transactions_bz") -> IncrementalLoad:
    return IncrementalLoad(lake, bookmarks, lines, process, table, type_loan_lines)


def driver_load(lake: Lake, bookmarks: Bookmarks, lines: DataFrame, process: str,
                table: str = "driver_bz") -> IncrementalLoad:
    return IncrementalLoad(lake, bookmarks, lines, process, table, type_driver_lines)


def customer_load(lake: Lake, bookmarks: Bookmarks, lines: DataFrame, process: str,
                  table: str = "customer_bz") -> IncrementalLoad:
    return IncrementalLoad(lake, bookmarks, lines, process, table, type_customer_lines,
                           upsert_keys=["customerId"], upsert_order=CUSTOMER_LINE_ORDER)
