"""Property tests of the merges on generated small tables (NULLs included)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loanlake.operators.merge import merge_latest, upsert

from .conftest import rows

SCHEMA = "k int, t int, v string"
values = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
row = st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 3), values)
unique_rows = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 3), values), max_size=6,
                       unique_by=lambda r: r[0])
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(target=unique_rows, source=unique_rows)
def test_upsert_with_unique_keys_is_idempotent(spark, target, source):
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(source, SCHEMA)
    once = upsert(t, s, ["k"])
    assert rows(upsert(once, s, ["k"])) == rows(once)
    keys = {r[0] for r in target} | {r[0] for r in source}
    assert sorted(r[0] for r in rows(once)) == sorted(keys)


@SETTINGS
@given(a=st.lists(row, max_size=8), b=st.lists(row, max_size=8))
def test_latest_merge_ignores_batch_order_and_replays(spark, a, b):
    da = spark.createDataFrame(a, SCHEMA)
    db = spark.createDataFrame(b, SCHEMA)
    ab = rows(merge_latest(da, db, ["k"], ["t", "v"]))
    assert ab == rows(merge_latest(db, da, ["k"], ["t", "v"]))
    assert ab == rows(merge_latest(merge_latest(da, db, ["k"], ["t", "v"]), db, ["k"], ["t", "v"]))
    assert len(ab) == len({r[0] for r in a + b})
