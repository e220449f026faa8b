"""Joining a large table to a small derived one without shuffling the large side.

A list derived at run time (the files of a batch, the re-landed files, the
small groups of a sketch) carries no size statistics, so Catalyst plans a
sort-merge join and shuffles the large side by the join key.  When the
derived side really is small it should be broadcast instead.  Its size is
checked, not assumed: the list is materialised once with ``checkpoint()``
(in the session's reliable checkpoint folder), counted, and broadcast only
when it has at most ``max_rows`` rows.  Above that the sort-merge join stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest derived side that is broadcast (rows).  File paths and group keys
# are ~100 bytes, so this bounds a broadcast at roughly 20 MB.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` materialised once, marked for broadcast when it has at most ``max_rows`` rows."""
    pinned = df.checkpoint()
    return F.broadcast(pinned) if pinned.count() <= max_rows else pinned


def same_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition: all keys are equal, NULL equal to NULL."""
    return reduce(Column.__and__, [left[k].eqNullSafe(right[k]) for k in keys])
