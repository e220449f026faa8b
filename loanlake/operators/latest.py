"""Latest row per key.

A landed feed repeats keys across files (every customer extract lists every
customer again; credit-risk snapshots are re-sent in correction files).  The
row to keep is the one with the greatest ordering tuple, usually
(file time, file path, then the values themselves so ties are deterministic).

This is written as an aggregation, ``max(struct(order..., row))`` per key, not
as a ``row_number()`` window: the aggregate runs a partial (map-side) step
before the shuffle, so a hot key, or the NULL key, is collapsed to one row per
input partition instead of landing whole in one task.  Struct comparison
orders NULL fields lowest, which is the tie rule the loads use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "__row"
_WIN = "__winner"


def _ordered(order: Sequence[str | Column]) -> list[Column]:
    out = []
    for i, o in enumerate(order):
        c = F.col(o) if isinstance(o, str) else o
        out.append(c.alias(f"__o{i}"))
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per distinct ``keys`` (NULL is a key of its own): the greatest by ``order``."""
    columns = df.columns
    winner = F.struct(*_ordered(order), F.struct(*[F.col(c) for c in columns]).alias(_ROW))
    return (df.groupBy(*[F.col(k) for k in keys])
              .agg(F.max(winner).alias(_WIN))
              .select(*[F.col(f"{_WIN}.{_ROW}.{c}").alias(c) for c in columns]))


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per distinct ``keys``: the least by ``order``."""
    columns = df.columns
    winner = F.struct(*_ordered(order), F.struct(*[F.col(c) for c in columns]).alias(_ROW))
    return (df.groupBy(*[F.col(k) for k in keys])
              .agg(F.min(winner).alias(_WIN))
              .select(*[F.col(f"{_WIN}.{_ROW}.{c}").alias(c) for c in columns]))
