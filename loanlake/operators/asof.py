"""As-of join: each left row meets the right row of the same key with the
greatest time not after its own, or nothing.

Spark has no native as-of join.  The obvious forms do not scale here: a
union-and-window over the key puts every row of a hot customer (a tenth of all
loans) in one task, and an equi-join on the key alone followed by a filter
multiplies every loan by its customer's snapshots.

Instead the right side is gathered into one array of versions per key, and the
join is a plain equi-join on the key with hot keys split over several tasks.
Each left row then picks its version from the array, so no row is ever
multiplied and a stray date far in the future costs nothing.  Times are unique
per key, so an array is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .skew import ROWS_PER_TASK, split_hot_join

_TIME = "__valid_from"
_VERSIONS = "__versions"
_IN_FORCE = "__in_force"


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    right_columns: Sequence[str],
    *,
    right_time_alias: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left outer as-of join on ``key`` where ``right_time <= left_time``.

    Right rows must be unique per (key, right_time).  Returns the left columns
    followed by ``right_columns`` (and ``right_time`` as ``right_time_alias``
    when given), one row per left row.  A key with more than
    ``rows_per_task`` left rows is spread over several tasks
    (``operators.skew``), its array copied to each.
    """
    version = F.struct(F.col(right_time).alias(_TIME), *[F.col(c) for c in right_columns])
    versions = (right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
                .groupBy(key).agg(F.collect_list(version).alias(_VERSIONS)))
    # Versions compare by their first field, the time.
    in_force = F.array_max(F.filter(_VERSIONS, lambda v: v[_TIME] <= F.col(left_time)))
    joined = split_hot_join(left, versions, key, "left", rows_per_task).withColumn(_IN_FORCE, in_force)
    out = [F.col(_IN_FORCE)[c].alias(c) for c in right_columns]
    if right_time_alias:
        out.append(F.col(_IN_FORCE)[_TIME].alias(right_time_alias))
    return joined.select(*left.columns, *out)
