"""Merges into tables that have no row-level MERGE.

Parquet tables cannot be updated in place, so an upsert is a join that builds
the table's next version, which the table store then swaps in.

``upsert`` is the general type-1 merge on a key: replace matched rows, insert
the rest, never delete.  It full-outer-joins target and source with presence
markers and picks a side per row, so a NULL in the source overwrites (a
column-wise ``coalesce`` would not).  Keys match with ``=`` by default, like
SQL ``MERGE`` (a NULL key never matches and is inserted again), or NULL-safely.
Source keys must be unique; the loaders deduplicate batches first.

``merge_latest`` is the commutative form the incremental loads use: the union
of target and batch, keeping the latest version of each key.  Replaying a
batch, or loading files in several runs, gives the same table as one run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .latest import latest_per_key

_T = "__t"
_S = "__s"


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    update_if: Callable[[Callable[[str], Column], Callable[[str], Column]], Column] | None = None,
    match_if: Callable[[Callable[[str], Column], Callable[[str], Column]], Column] | None = None,
) -> DataFrame:
    """Type-1 upsert of ``source`` into ``target`` on ``keys``.

    ``update_if(t, s)`` guards the update of a matched row (``t("col")`` and
    ``s("col")`` address target and source columns); a matched row whose guard
    is false keeps the target version.  ``match_if`` adds a predicate to the
    match condition itself, as SQL ``MERGE ... ON`` does: a source row that
    fails it counts as unmatched and is inserted.
    """
    columns = target.columns
    t = target.select(*[F.col(c).alias(f"{_T}{c}") for c in columns], F.lit(True).alias(f"{_T}present"))
    s = source.select(*[F.col(c).alias(f"{_S}{c}") for c in columns], F.lit(True).alias(f"{_S}present"))

    def tc(c: str) -> Column:
        return F.col(f"{_T}{c}")

    def sc(c: str) -> Column:
        return F.col(f"{_S}{c}")

    cond = None
    for k in keys:
        eq = tc(k).eqNullSafe(sc(k)) if null_safe else (tc(k) == sc(k))
        cond = eq if cond is None else cond & eq
    if match_if is not None:
        cond = cond & match_if(tc, sc)
    joined = t.join(s, cond, "full_outer")
    in_t = F.col(f"{_T}present").isNotNull()
    in_s = F.col(f"{_S}present").isNotNull()
    guard = F.lit(True) if update_if is None else F.coalesce(update_if(tc, sc), F.lit(False))
    take_source = in_s & (~in_t | guard)
    return joined.select(*[F.when(take_source, sc(c)).otherwise(tc(c)).alias(c) for c in columns])


def merge_latest(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                 order: Sequence[str | Column]) -> DataFrame:
    """Next table version: the latest row per key over the target and a new batch."""
    rows = batch if target is None else target.unionByName(batch)
    return latest_per_key(rows, keys, order)
