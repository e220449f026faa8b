"""Joins that split hot keys across tasks.

One customer can hold a large share of all loans.  In a sort-merge join on
the customer id every row of that customer lands in one task.  Adaptive
execution can split such a partition at run time, but only when it is
enabled and its thresholds fit; this operator splits hot keys explicitly:

1. count rows per key on the large side (a partial aggregate, so the count
   itself never routes a hot key's rows to one task) and keep the keys with
   more than ``rows_per_task`` rows, each with ``ceil(count / rows_per_task)``
   salts.  That list has at most ``total / rows_per_task`` keys; it is
   broadcast only after a size check.
2. give each large-side row of a hot key a salt in ``[0, salts)`` taken from
   a hash of the row itself (deterministic, so a retried task routes every
   row exactly as before), each row with a NULL key one of
   ``NULL_SALTS`` salts, and every other row salt 0;
3. replicate each small-side row of a hot key once per salt, and join on
   (key, salt).

Every large-side row meets exactly the small-side rows of its key, once, so
inner and left outer joins keep their meaning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import broadcast_if_small

_SALTS = "__salts"
_SALT = "__salt"
# Rows of one key that one task should handle at most.
ROWS_PER_TASK = 2_000_000
# Parts over which rows with a NULL key are spread.
NULL_SALTS = 1_000


def hot_keys(large: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Key values with more than ``rows_per_task`` rows and the number of salts each needs."""
    present = large
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    counts = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    hot = counts.where(F.col("__n") > rows_per_task).select(
        *keys, F.ceil(F.col("__n") / F.lit(rows_per_task)).cast("int").alias(_SALTS))
    return broadcast_if_small(hot)


def salt_hot_keys(large: DataFrame, small: DataFrame, keys: Sequence[str],
                  rows_per_task: int = ROWS_PER_TASK, salt: str = _SALT) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``salt`` column: hot keys' large rows spread, their small rows copied per salt.

    Joining on ``keys`` plus ``salt`` then meets every large row with exactly
    the small rows of its key, once.
    """
    hot = hot_keys(large, keys, rows_per_task)
    row_hash = F.xxhash64(*[F.col(c) for c in large.columns])
    # Rows without a key match nothing, whatever their salt.
    no_key = F.greatest(*[F.isnull(k) for k in keys], F.lit(False))
    salted_large = large.join(hot, list(keys), "left").withColumn(
        salt, F.when(no_key, F.pmod(row_hash, F.lit(NULL_SALTS))).when(F.col(_SALTS).isNull(), F.lit(0))
        .otherwise(F.pmod(row_hash, F.col(_SALTS))).cast("int")
    ).drop(_SALTS)
    copies = F.when(F.col(_SALTS).isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col(_SALTS) - 1))
    salted_small = small.join(hot, list(keys), "left").withColumn(salt, F.explode(copies)).drop(_SALTS)
    return salted_large, salted_small


def split_hot_join(large: DataFrame, small: DataFrame, key: str, how: str = "left",
                   rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``large.join(small, key, how)`` with hot keys of ``large`` spread over several tasks.

    ``how`` is "inner", "left", "left_semi" or "left_anti"; the result has the
    columns of the plain equi-join on ``key``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("split_hot_join supports inner, left, left_semi and left_anti joins")
    if large.isStreaming:
        # A micro-batch is bounded by the trigger size, and a stream cannot be
        # counted ahead of its own execution: join it directly.
        return large.join(small, key, how)
    salted_large, salted_small = salt_hot_keys(large, small, [key], rows_per_task)
    joined = salted_large.join(salted_small, [key, _SALT], how).drop(_SALT)
    if how in ("left_semi", "left_anti"):
        return joined.select(*large.columns)
    others = [c for c in large.columns if c != key] + [c for c in small.columns if c != key]
    return joined.select(key, *others)
