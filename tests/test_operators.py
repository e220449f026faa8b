"""Operators against brute-force versions on small inputs with odd rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from loanlake.operators.asof import asof_join
from loanlake.operators.features import (
    feature_state,
    features_from_state,
    fold_feature_state,
    loan_features,
)
from loanlake.operators.latest import latest_per_key
from loanlake.operators.merge import merge_latest, upsert

from .conftest import rows


def test_latest_per_key_null_key_and_ties(spark):
    df = spark.createDataFrame([
        ("a", 1, "f1", "x"), ("a", 2, "f1", "y"), ("a", 2, "f1", None),
        (None, 1, "f2", "p"), (None, 1, "f3", "q"),
        ("b", 5, "f1", None),
    ], "k string, t int, f string, v string")
    got = rows(latest_per_key(df, ["k"], ["t", "f", "v"]))
    assert got == rows(spark.createDataFrame(
        [("a", 2, "f1", "y"), (None, 1, "f3", "q"), ("b", 5, "f1", None)], df.schema))


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "old1"), (2, "old2")], "k int, v string")
    source = spark.createDataFrame([(2, None), (3, "new3")], "k int, v string")
    assert rows(upsert(target, source, ["k"])) == [(1, "old1"), (2, None), (3, "new3")]


def test_upsert_null_keys(spark):
    target = spark.createDataFrame([(None, "t")], "k int, v string")
    source = spark.createDataFrame([(None, "s")], "k int, v string")
    assert rows(upsert(target, source, ["k"])) == [(None, "s"), (None, "t")]
    assert rows(upsert(target, source, ["k"], null_safe=True)) == [(None, "s")]


def test_upsert_guard_in_update_or_in_match(spark):
    target = spark.createDataFrame([(1, "a", "f1"), (2, "b", "f1")], "k int, v string, file string")
    source = spark.createDataFrame([(1, "a2", "f1"), (2, "b2", "f2")], "k int, v string, file string")

    def other_file(t, s):
        return t("file") != s("file")

    assert rows(upsert(target, source, ["k"], update_if=other_file)) == [(1, "a", "f1"), (2, "b2", "f2")]
    # With the predicate in the match condition, an unchanged file is not
    # matched and is inserted a second time.
    assert rows(upsert(target, source, ["k"], match_if=other_file)) == [
        (1, "a", "f1"), (1, "a2", "f1"), (2, "b2", "f2")]


def test_merge_latest_is_idempotent_and_order_free(spark):
    schema = "k string, t int, v string"
    a = spark.createDataFrame([("x", 1, "a"), ("y", 1, "b")], schema)
    b = spark.createDataFrame([("x", 2, "c"), ("z", 1, None)], schema)
    once = rows(merge_latest(a, b, ["k"], ["t", "v"]))
    twice = rows(merge_latest(merge_latest(a, b, ["k"], ["t", "v"]), b, ["k"], ["t", "v"]))
    swapped = rows(merge_latest(b, a, ["k"], ["t", "v"]))
    assert once == twice == swapped == [("x", 2, "c"), ("y", 1, "b"), ("z", 1, None)]


def _brute_asof(loans, snaps):
    out = []
    for key, day, lid in loans:
        best = None
        for k, d, v in snaps:
            if key is not None and day is not None and k == key and d <= day and (best is None or d > best[0]):
                best = (d, v)
        out.append((key, day, lid, best[1] if best else None, best[0] if best else None))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_asof_join_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    base = dt.date(2023, 1, 1)
    snaps, seen = [], set()
    for _ in range(60):
        k, d = rnd.choice([1, 2, 3, None]), base + dt.timedelta(days=rnd.randrange(0, 700))
        if (k, d) not in seen:
            seen.add((k, d))
            snaps.append((k, d, rnd.randrange(100)))
    loans = [(rnd.choice([1, 2, 3, 4, None]),
              rnd.choice([None, base + dt.timedelta(days=rnd.randrange(-30, 760))]), i) for i in range(300)]
    # A hot key: many loans of one customer.
    loans += [(1, base + dt.timedelta(days=rnd.randrange(0, 700)), 1000 + i) for i in range(200)]
    ldf = spark.createDataFrame(loans, "customer_id int, date date, loan_id int")
    sdf = spark.createDataFrame(snaps, "customer_id int, date date, score int")
    got = asof_join(ldf, sdf, "customer_id", "date", "date", ["score"], right_time_alias="risk_date",
                    rows_per_task=5)
    assert got.count() == len(loans)
    assert rows(got) == sorted(_brute_asof(loans, snaps), key=lambda t: [(v is not None, str(v)) for v in t])


DETAIL = ("date date, payment_period int, currency_type string, evaluation_channel string, category string, "
          "loan_amount double, current_debt double, interest_rate double, health_score int, monthly_salary int")


def _detail(spark, n, seed):
    rnd = random.Random(seed)
    data = []
    for _ in range(n):
        data.append((rnd.choice([dt.date(2024, 1, 5), None]), rnd.choice([12, None]), rnd.choice(["USD", None]),
                     "ONLINE", rnd.choice(["A", None]),
                     rnd.choice([100.0, 300.0, 800.0, None]), rnd.choice([0.25, None]), rnd.choice([5.0, 7.5, None]),
                     rnd.choice([90, 110, None]), rnd.choice([2000, None])))
    return spark.createDataFrame(data, DETAIL)


def test_folded_feature_state_equals_full_aggregation(spark):
    full = _detail(spark, 400, 11)
    old, new = full.randomSplit([0.6, 0.4], seed=3)
    folded = features_from_state(fold_feature_state(feature_state(old), feature_state(new)))

    def rounded(df):
        return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows(df)]

    assert rounded(folded.select(*loan_features(full).columns)) == rounded(loan_features(full))


def test_fold_two_batches_worked_numbers(spark):
    a = spark.createDataFrame([(dt.date(2024, 1, 5), 12, "USD", "ONLINE", "A", 100.0, 0.0, 5.0, 100, 1),
                               (dt.date(2024, 1, 5), 12, "USD", "ONLINE", "A", 300.0, 0.0, 5.0, 100, 1)], DETAIL)
    b = spark.createDataFrame([(dt.date(2024, 1, 5), 12, "USD", "ONLINE", "A", 800.0, 0.0, 5.0, 100, 1)], DETAIL)
    got = features_from_state(fold_feature_state(feature_state(a), feature_state(b))).first()
    assert (got.Total_loan_amount, got.Avg_loan_amount) == (1200.0, 400.0)


def test_broadcast_only_below_the_size_check(spark):
    from loanlake.operators.joins import broadcast_if_small

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(0, 1000, 100).withColumnRenamed("id", "k")

    def plan(side):
        return big.join(side, "k", "left_semi")._jdf.queryExecution().executedPlan().toString()

    # Without Catalyst's own size-based broadcast, only the checked hint can broadcast.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(broadcast_if_small(small, max_rows=10))
        assert "BroadcastHashJoin" not in plan(broadcast_if_small(small, max_rows=9))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert big.join(broadcast_if_small(small, max_rows=9), "k", "left_semi").count() == 10


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_split_hot_join_equals_plain_join(spark, how):
    from loanlake.operators.skew import split_hot_join

    rnd = random.Random(5)
    # Customer 7 is hot; NULL keys and keys with no risk rows included.
    loans = [(rnd.choice([7] * 8 + [1, 2, 3, None]), i, rnd.choice(["x", "y"])) for i in range(400)]
    loans += [(7, 1000, "x")] * 5  # identical lines land on the same salt
    risk = [(7, "a"), (7, "b"), (1, "c"), (9, "d"), (None, "e")]
    ldf = spark.createDataFrame(loans, "customer_id int, loan int, tag string")
    rdf = spark.createDataFrame(risk, "customer_id int, snap string")
    got = split_hot_join(ldf, rdf, "customer_id", how, rows_per_task=20)
    plain = ldf.join(rdf, "customer_id", how)
    assert rows(got) == rows(plain.select(*got.columns))
