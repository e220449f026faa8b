"""Withdrawn loan files leave every table as if they had never been loaded; empty feeds give empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlake.plans.audit import row_digest, unchanged
from loanlake.jobs import layers
from loanlake.plans import gold, medallion
from loanlake.plans.medallion import BRONZE_TABLES, TABLE_COLUMNS, Medallion
from loanlake.plans.retraction import withdraw_loan_files
from loanlake.sources.lake import Lake

from .conftest import rows
from .test_loads import D1, D2, _clean, all_feeds

LOAN_TABLES = ["transactions_bz", "transactions_sl", "aggLoanTrx", "feature_loan_trx"]


def _loan_tables(flow):
    return {name: _clean(rows(flow.table(name))) for name in LOAN_TABLES}


def _without(feeds, path_part):
    return feeds | {"loan_feed": feeds["loan_feed"].where(~F.col("input_file").contains(path_part))}


def test_withdrawn_files_leave_no_trace(spark):
    feeds = all_feeds(spark)
    files = sorted(r[0] for r in feeds["loan_feed"].select("input_file").distinct().collect())
    flow = Medallion(Lake.fresh(spark, "test_withdraw"))
    flow.run(all_feeds(spark, D1))
    flow.run(all_feeds(spark, D2))
    before = _loan_tables(flow)
    assert withdraw_loan_files(flow, "no such file") == 0 and _loan_tables(flow) == before

    # The first load's batch holds this file only, so the withdrawal empties it.
    assert withdraw_loan_files(flow, files[0]) == 1
    expected = Medallion(Lake.fresh(spark, "test_never_loaded"))
    expected.run(_without(all_feeds(spark, D2), files[0]))
    assert _loan_tables(flow) == _loan_tables(expected)
    assert withdraw_loan_files(flow, files[0]) == 0 and _loan_tables(flow) == _loan_tables(expected)

    # Later loads don't bring the file back, and a second withdrawal adds to the first.
    flow.run(feeds)
    expected.run(_without(feeds, files[0]))
    assert _loan_tables(flow) == _loan_tables(expected)
    assert withdraw_loan_files(flow, files[1]) == 1
    fresh = Medallion(Lake.fresh(spark, "test_never_loaded_two"))
    fresh.run(_without(_without(feeds, files[0]), files[1]))
    assert _loan_tables(flow) == _loan_tables(fresh)


def test_a_withdrawal_that_died_is_finished_by_the_next(spark, monkeypatch):
    feeds = all_feeds(spark)
    file = feeds["loan_feed"].agg(F.max("input_file")).first()[0]
    flow = Medallion(Lake.fresh(spark, "test_withdraw_died"))
    flow.run(feeds)
    from loanlake.plans import retraction

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(retraction, "loan_detail", stop)
        with pytest.raises(RuntimeError):
            withdraw_loan_files(flow, file)
    withdraw_loan_files(flow, file)
    expected = Medallion(Lake.fresh(spark, "test_withdraw_whole"))
    expected.run(_without(feeds, file))
    assert _loan_tables(flow) == _loan_tables(expected)


@pytest.fixture
def empty_feeds(spark, scratch):
    for feed, lines in all_feeds(spark).items():
        lines.where("false").write.parquet(f"{scratch}/{feed}.parquet")
    spark.createDataFrame([], "process_name string, watermark_time timestamp").write.parquet(f"{scratch}/load_watermarks.parquet")
    return scratch


@pytest.mark.parametrize("job, like", [
    (layers.medallion_end_to_end, "feature_loan_trx"),
    (layers.loan_file_retraction, "feature_loan_trx"),
])
def test_empty_feeds_give_empty_tables(spark, empty_feeds, job, like):
    got = job(spark, empty_feeds)
    full = Medallion(Lake.fresh(spark, "test_types"))
    assert got.columns == TABLE_COLUMNS[like] and got.count() == 0
    assert [f.dataType for f in got.schema] == [f.dataType for f in medallion.empty_table(full.lake.spark, like).schema]


def test_empty_tables_have_the_types_of_loaded_ones(spark):
    flow = Medallion(Lake.fresh(spark, "test_loaded_types"))
    flow.run(all_feeds(spark))
    for name in [*BRONZE_TABLES.values(), "customer_sl", "driver_sl", *LOAN_TABLES[1:]]:
        types = [[(f.name, f.dataType) for f in df.schema] for df in (flow.table(name), medallion.empty_table(spark, name))]
        assert types[0] == types[1], name


def test_table_counts_as_unchanged_only_with_the_same_rows(spark):
    lake = Lake.fresh(spark, "test_unchanged")
    lake.overwrite("t", spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "n int, s string"))
    before = lake.pinned("t")
    for new, same in (([(2, None), (1, "a"), (1, "a")], True), ([(2, None), (2, None), (1, "a")], False), ([(1, "a"), (2, None)], False)):
        lake.overwrite("t", spark.createDataFrame(new, "n int, s string"))
        after = lake.read("t")
        assert unchanged(before, row_digest(before), after, row_digest(after)) is same
    assert unchanged(before, row_digest(before), before, row_digest(before))


def test_a_load_and_a_withdrawal_join_the_loans_once_each(spark, monkeypatch):
    joined = []
    join = gold.split_hot_join
    monkeypatch.setattr(gold, "split_hot_join", lambda large, *rest: joined.append(1) or join(large, *rest))
    flow = Medallion(Lake.fresh(spark, "test_joins"))
    feeds = all_feeds(spark)
    flow.run(feeds)
    assert len(joined) == 1
    withdraw_loan_files(flow, feeds["loan_feed"].first()["input_file"])
    assert len(joined) == 2
