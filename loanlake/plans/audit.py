"""Load audits over any loaded table: rows per source file, rows per date, previews.

These are the checks an operator runs after a load: did every file arrive
whole, how many rows landed per business date, and what do the first rows
look like.  All are aggregations or a bounded ordered read; nothing brings a
whole table to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_per_file(table: DataFrame, file_column: str = "InputFile") -> DataFrame:
    """Row count per source file of a bronze or silver table."""
    return table.groupBy(file_column).agg(F.count(F.lit(1)).alias("row_count"))


def rows_per_date(table: DataFrame, date_column: str = "date") -> DataFrame:
    """Row count per business date (NULL dates as one group)."""
    return table.groupBy(date_column).agg(F.count(F.lit(1)).alias("row_count"))


def preview(table: DataFrame, n: int = 2) -> DataFrame:
    """The first ``n`` rows in a total order of all columns, so the preview is repeatable."""
    return table.orderBy(*[F.col(c).asc_nulls_first() for c in table.columns]).limit(n)


def row_digest(table: DataFrame) -> tuple:
    """Row count and sums of two row hashes: equal for equal rows in any order, found in one scan without a shuffle."""
    def total(*columns):
        return F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))

    return tuple(table.agg(F.count(F.lit(1)), total(*table.columns), total(F.lit(1), *reversed(table.columns))).first())


def unchanged(before: DataFrame, digest: tuple, after: DataFrame, digest_after: tuple) -> bool:
    """Whether a table has the same rows, repeats counted, as when ``digest`` was taken of it.

    A table still made of the same files can only differ if a file's content
    did, which the digests tell.  The rows of one that was written anew are
    compared themselves.
    """
    if digest != digest_after:
        return False
    return sorted(before.inputFiles()) == sorted(after.inputFiles()) or (
        before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty())
