"""Table store, bookmarks and incremental loads: reruns, retries and split deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanlake.plans.bookmarks import EPOCH, PROCESSES, Bookmarks, advanced_bookmarks, setup_bookmarks
from loanlake.plans.bronze import loan_load
from loanlake.plans.medallion import TABLE_COLUMNS, Medallion
from loanlake.schemas import LOAN_PROCESS
from loanlake.sources.lake import Lake

from .conftest import rows

LOAN_SCHEMA = ("date string, customerId string, paymentPeriod string, loanAmount string, currencyType string, "
               "evaluationChannel string, interest_rate string, input_file string, file_modified timestamp")
DRIVER_SCHEMA = ("date string, customerId string, monthly_salary string, health_score string, current_debt string, "
                 "category string, input_file string, file_modified timestamp")
CUSTOMER_SCHEMA = ("customerId string, firstName string, lastName string, phone string, email string, gender string, "
                   "address string, is_active string, input_file string, file_modified timestamp")

D1, D2, D3 = dt.datetime(2024, 1, 2), dt.datetime(2024, 2, 2), dt.datetime(2024, 3, 2)


def loan_lines(spark):
    # Made-up loan lines over three landing days; a repeated line and a late loan included.
    return spark.createDataFrame([
        ("01/01/2024", "CUS00000000001", "12", "100.00", "USD", "ONLINE", "5.00", "l1.csv", D1),
        ("01/01/2024", "CUS00000000001", "12", "100.00", "USD", "ONLINE", "5.00", "l1.csv", D1),
        ("01/02/2024", "CUS00000000002", "24", "250.50", "EUR", "BRANCH", "7.25", "l2.csv", D2),
        ("15/06/2023", "CUS00000000003", "36 months", "1,000.00", "usd", "Online", "9%", "l2.csv", D2),
        ("01/03/2024", None, "12", "NaN", None, "AGENT", None, "l3.csv", D3),
        ("01/03/2024", "CUS00000000001", "12", "80.00", "USD", "ONLINE", "4.00", "l3.csv", D3),
    ], LOAN_SCHEMA)


def driver_lines(spark):
    return spark.createDataFrame([
        ("2023-12-15", "CUS00000000001", "3000", "99", "500.00", "SALARIED", "d1.txt", D1),
        ("2023-12-15", "CUS00000000002", None, None, "NaN", None, "d1.txt", D1),
        ("2024-01-15", "CUS00000000001", "3100", "101", "450.00", "SALARIED", "d2.txt", D2),
        # A correction of an earlier snapshot, and a lower salary arriving late.
        ("2023-12-15", "CUS00000000001", "2900", "98", "500.00", "SALARIED", "d2_correction.txt", D2),
        ("2024-02-15", "CUS00000000004", "1500", "120", "0.00", "STUDENT", "d3.txt", D3),
    ], DRIVER_SCHEMA)


def customer_lines(spark):
    return spark.createDataFrame([
        ("CUS00000000001", "Ann", "Lee", "0555", "ann@example.com", "F", "1 Main St, \"A\"", "True", "c1.txt", D1),
        ("CUS00000000002", "Bo", "Kim", "0556", None, "M", "2 Main St", "False", "c1.txt", D1),
        ("CUS00000000001", "Ann", "Lee", "0999", "ann@example.com", "F", "1 Main St", "True", "c2.txt", D3),
        (None, "No", "Id", None, None, None, None, None, "c2.txt", D3),
    ], CUSTOMER_SCHEMA)


def all_feeds(spark, upto=None):
    feeds = {"customer_feed": customer_lines(spark), "driver_feed": driver_lines(spark), "loan_feed": loan_lines(spark)}
    if upto is None:
        return feeds
    return {k: v.where(F.col("file_modified") <= F.lit(upto)) for k, v in feeds.items()}


def test_lake_versions_and_batches(spark):
    lake = Lake.fresh(spark, "test_lake")
    assert not lake.exists("t")
    lake.overwrite("t", spark.createDataFrame([(1,)], "x int"))
    lake.overwrite("t", lake.read("t").withColumn("x", F.col("x") + 1))
    assert rows(lake.read("t")) == [(2,)]
    lake.append_batch("b", spark.createDataFrame([(1,), (2,)], "x int"), "one")
    lake.append_batch("b", spark.createDataFrame([(3,)], "x int"), "two")
    lake.append_batch("b", spark.createDataFrame([(1,), (2,)], "x int"), "one")  # a retry of batch one
    assert rows(lake.read("b")) == [(1,), (2,), (3,)]


def test_bookmark_setup_is_idempotent_and_keeps_existing(spark):
    existing = spark.createDataFrame([("ingestion_customer", D2), ("other", D1)],
                                     "process_name string, watermark_time timestamp")
    once = setup_bookmarks(spark, existing, PROCESSES, EPOCH)
    twice = setup_bookmarks(spark, once, PROCESSES, EPOCH)
    assert rows(once) == rows(twice) == [
        ("customer_driver", EPOCH), ("ingestion_customer", D2), ("ingestion_transaction", EPOCH), ("other", D1)]


def test_bookmarks_never_move_backwards(spark):
    marks = Bookmarks(Lake.fresh(spark, "test_marks"))
    marks.setup()
    marks.advance(LOAN_PROCESS, D2)
    marks.advance(LOAN_PROCESS, D1)
    assert marks.get(LOAN_PROCESS) == D2
    feeds = {LOAN_PROCESS: loan_lines(spark)}
    moved = advanced_bookmarks(feeds, marks.frame()).where(F.col("process_name") == LOAN_PROCESS).first()
    assert moved.watermark_time == D3


def test_loan_load_rerun_and_retry_add_nothing(spark):
    lake = Lake.fresh(spark, "test_loan_load")
    marks = Bookmarks(lake)
    marks.setup()
    lines = loan_lines(spark)
    crashed = loan_load(lake, marks, lines, LOAN_PROCESS)
    crashed.write()  # stops before the bookmark moves
    assert marks.get(LOAN_PROCESS) == EPOCH
    result = loan_load(lake, marks, lines, LOAN_PROCESS).run()
    assert result.rows_read == 6 and marks.get(LOAN_PROCESS) == D3
    rerun = loan_load(lake, marks, lines, LOAN_PROCESS).run()
    assert not rerun.loaded
    table = lake.read("transactions_bz")
    assert table.count() == 6
    assert table.where(F.col("loanAmount").isNull()).count() == 1  # '1,000.00'
    assert table.where(F.isnan("loanAmount")).count() == 1


def _tables(flow):
    return {name: rows(flow.table(name)) for name in TABLE_COLUMNS}


def _clean(table_rows):
    return [tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in table_rows]


def test_split_deliveries_equal_one_run_and_rerun_changes_nothing(spark):
    one = Medallion(Lake.fresh(spark, "test_one"))
    one.run(all_feeds(spark))
    split = Medallion(Lake.fresh(spark, "test_split"))
    split.run(all_feeds(spark, D1))
    split.run(all_feeds(spark, D2))
    split.run(all_feeds(spark))
    a, b = _tables(one), _tables(split)
    for name in TABLE_COLUMNS:
        assert _clean(a[name]) == _clean(b[name]), name
    again = split.run(all_feeds(spark))
    assert not any(r.loaded for r in again.values())
    c = _tables(split)
    for name in TABLE_COLUMNS:
        assert _clean(b[name]) == _clean(c[name]), name
    # The late, lower salary re-imputes the earlier missing one.
    risk = {(r.customer_id, r.date): r for r in split.table("driver_sl").collect()}
    assert risk[(2, dt.date(2023, 12, 15))].monthly_salary == 1500
    assert risk[(1, dt.date(2023, 12, 15))].monthly_salary == 2900  # the correction wins


def test_replay_by_landing_day_equals_one_run(spark):
    from loanlake.plans.medallion import landing_days, replay_by_landing_day

    feeds = all_feeds(spark)
    assert landing_days(feeds) == [D1.date(), D2.date(), D3.date()]
    one = Medallion(Lake.fresh(spark, "test_replay_one"))
    one.run(feeds)
    replayed = Medallion(Lake.fresh(spark, "test_replay"))
    replay_by_landing_day(replayed, feeds)
    for name in TABLE_COLUMNS:
        assert _clean(rows(one.table(name))) == _clean(rows(replayed.table(name))), name


def test_rerun_after_a_stop_before_gold_rebuilds_gold(spark):
    flow = Medallion(Lake.fresh(spark, "test_stop"))
    flow.run(all_feeds(spark, D1))
    flow.bookmarks.setup()
    flow.land(all_feeds(spark))
    flow.load_bronze()  # the run stops here, before silver and gold
    flow.run(all_feeds(spark))
    fresh = Medallion(Lake.fresh(spark, "test_stop_fresh"))
    fresh.run(all_feeds(spark))
    assert _clean(rows(flow.table("feature_loan_trx"))) == _clean(rows(fresh.table("feature_loan_trx")))


def test_audits_and_create_or_merge(spark):
    from loanlake.operators.merge import upsert
    from loanlake.plans.audit import preview, rows_per_date, rows_per_file

    lake = Lake.fresh(spark, "test_audit")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    second = spark.createDataFrame([(2, "c"), (3, None)], "k int, v string")

    def merge(target, source):
        return upsert(target, source, ["k"])

    lake.create_or_merge("t", first, merge)
    lake.create_or_merge("t", second, merge)
    assert rows(lake.read("t")) == [(1, "a"), (2, "c"), (3, None)]
    lines = loan_lines(spark).withColumnRenamed("input_file", "InputFile")
    assert rows(rows_per_file(lines)) == [("l1.csv", 2), ("l2.csv", 2), ("l3.csv", 2)]
    assert rows(rows_per_date(lines))[0] == ("01/01/2024", 2)
    assert [r.InputFile for r in preview(lines, 2).collect()] == ["l1.csv", "l1.csv"]


def test_driver_upsert_rewrites_only_touched_months(spark):
    import glob as _glob

    from loanlake.plans.bronze import type_driver_lines
    from loanlake.plans.silver import upsert_drivers_by_month

    lake = Lake.fresh(spark, "test_months")

    def month_files(month):
        folder = lake.path("driver_sl").split(":", 1)[-1]
        return sorted(_glob.glob(f"{folder}/snapshot_month={month}/*.parquet"))

    def lines(rows):
        return type_driver_lines(spark.createDataFrame(rows, DRIVER_SCHEMA))

    first = lines([("2024-01-15", "CUS00000000001", "3000", "99", "1.00", "A", "d1.txt", D1),
                   ("2024-02-15", "CUS00000000001", None, "99", "1.00", "A", "d1.txt", D1)])
    upsert_drivers_by_month(lake, "driver_sl", first, None)
    january = month_files("2024-01-01")
    second = lines([("2024-02-15", "CUS00000000001", "3500", "98", "2.00", "A", "d2.txt", D2)])
    upsert_drivers_by_month(lake, "driver_sl", first.unionByName(second), second)
    assert month_files("2024-01-01") == january  # January untouched
    feb = lake.read("driver_sl").where(F.col("date") == dt.date(2024, 2, 15)).first()
    assert feb.monthly_salary == 3500 and feb.InputFile == "d2.txt"
    # A lower salary elsewhere changes the minimum: every month is rewritten.
    third = lines([("2024-01-15", "CUS00000000002", None, None, None, None, "d3.txt", D3),
                   ("2024-03-15", "CUS00000000003", "1000", "120", "0", "B", "d3.txt", D3)])
    everything = first.unionByName(second).unionByName(third)
    upsert_drivers_by_month(lake, "driver_sl", everything, third)
    assert month_files("2024-01-01") != january
    got = {(r.customer_id, r.date): r.monthly_salary for r in lake.read("driver_sl").collect()}
    assert got[(2, dt.date(2024, 1, 15))] == 1000 and got[(1, dt.date(2024, 1, 15))] == 3000


def test_csv_folders_loaded_in_place_with_file_pruning(spark, scratch):
    import os

    from loanlake.schemas import FEED_COLUMNS
    from loanlake.sources.feeds import read_landed_csv

    def land(feed, name, header, lines, stamp):
        folder = os.path.join(scratch, feed)
        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, name)
        with open(path, "w") as fh:
            fh.write(",".join(header) + "\n" + "".join(line + "\n" for line in lines))
        os.utime(path, (stamp.timestamp(), stamp.timestamp()))

    # Made-up landed files: one customer extract, one snapshot file, two loan files on two days.
    land("customer_feed", "c1.txt", FEED_COLUMNS["customer_feed"],
         ['CUS00000000001,Ann,Lee,0555,a@b.com,F,"1 Main St, A",True'], D1)
    land("driver_feed", "d1.txt", FEED_COLUMNS["driver_feed"], ["2023-12-15,CUS00000000001,3000,99,1.50,A"], D1)
    land("loan_feed", "l1.csv", FEED_COLUMNS["loan_feed"], ["01/01/2024,CUS00000000001,12,100.00,USD,ONLINE,5.00"], D1)

    def reader(name):
        return lambda after: read_landed_csv(spark, os.path.join(scratch, name), FEED_COLUMNS[name],
                                             modified_after=after)

    feeds = {name: reader(name) for name in FEED_COLUMNS}
    flow = Medallion(Lake.fresh(spark, "test_in_place"))
    first = flow.run(feeds, land=False)
    assert first["loan_feed"].rows_read == 1
    land("loan_feed", "l2.csv", FEED_COLUMNS["loan_feed"], ["02/01/2024,CUS00000000001,12,50.00,USD,ONLINE,4.00"], D2)
    second = flow.run(feeds, land=False)
    assert second["loan_feed"].rows_read == 1 and not second["driver_feed"].loaded
    features = flow.table("feature_loan_trx").collect()
    assert sorted(r.Total_loan_amount for r in features) == [50.0, 100.0]
    assert {r.category for r in features} == {"A"}
