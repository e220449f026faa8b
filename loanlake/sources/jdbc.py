"""Parallel extract of a relational table over JDBC.

A single JDBC read is one task on one connection.  Splitting the table into
non-overlapping key ranges, one ``WHERE`` predicate per range, makes Spark
open one connection per range and read them in parallel; every row falls in
exactly one range (NULL keys get a range of their own), so the union is the
whole table, unfiltered.  The key here is text (customer ids are 'CUS' plus
digits), so the ranges are given as ordered string bounds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def _quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def range_predicates(column: str, bounds: Sequence[str]) -> list[str]:
    """Predicates covering every value of ``column`` once: below, between and above the bounds, and NULL."""
    bounds = sorted(set(bounds))
    if not bounds:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    preds = [f"{column} < {_quote(bounds[0])}"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"{column} >= {_quote(lo)} AND {column} < {_quote(hi)}")
    preds.append(f"{column} >= {_quote(bounds[-1])}")
    preds.append(f"{column} IS NULL")
    return preds


def numbered_id_bounds(prefix: str, width: int, upper: int, parts: int) -> list[str]:
    """Bounds splitting ids ``prefix`` + zero-padded numbers below ``upper`` into ``parts`` ranges."""
    step = max(1, upper // max(1, parts))
    return [f"{prefix}{n:0{width}d}" for n in range(step, upper, step)]


def jdbc_extract(spark: SparkSession, url: str, table: str, key: str, bounds: Sequence[str],
                 properties: Mapping[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read the whole ``table`` in parallel, one connection per key range."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    return spark.read.jdbc(url, table, predicates=range_predicates(key, bounds), properties=props)
