"""Cases that once lost, repeated or misread rows, on small made-up input."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loanlake.functions.parsing import INT_PATTERN
from loanlake.operators.asof import asof_join
from loanlake.operators.skew import salt_hot_keys
from loanlake.plans.gold import null_risk
from loanlake.plans.silver import half_written, silver_drivers, upsert_drivers_by_month
from loanlake.schemas import FEED_COLUMNS, SILVER_DRIVER
from loanlake.sources import landing
from loanlake.sources.feeds import read_landed_csv
from loanlake.sources.lake import Lake
from loanlake.sources.landing import land_new_files, read_landing

from .conftest import rows


def test_files_of_equal_time_are_landed_once_over_several_runs(spark, scratch):
    columns, when = FEED_COLUMNS["loan_feed"], dt.datetime(2024, 1, 5, 12)
    schema = ", ".join(f"{c} string" for c in columns) + ", input_file string, file_modified timestamp"
    lines = spark.createDataFrame([(*["x"] * len(columns), name, when) for name in ("a.csv", "b.csv")], schema)
    for visible in (["a.csv"], ["a.csv", "b.csv"], ["a.csv", "b.csv"], ["a.csv", "b.csv"]):
        land_new_files(spark, lines.where(F.col("input_file").isin(visible)), f"{scratch}/landing", columns)
    assert sorted(r[0] for r in read_landing(spark, f"{scratch}/landing", columns).select("input_file").collect()) == ["a.csv", "b.csv"]


def test_bookmark_is_read_in_the_system_zone_whatever_the_session_zone(spark, scratch):
    columns = FEED_COLUMNS["driver_feed"]
    for name, hour in (("old", 11), ("new", 13)):
        path = f"{scratch}/{name}.csv"
        with open(path, "w") as f:
            f.write(",".join(columns) + "\n" + ",".join([name] * len(columns)) + "\n")
        moment = dt.datetime(2024, 1, 5, hour).timestamp()
        os.utime(path, (moment, moment))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = read_landed_csv(spark, scratch, columns, modified_after=dt.datetime(2024, 1, 5, 12)).collect()
            assert [r[0] for r in rows] == ["new"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_rows_without_a_key_are_spread(spark):
    large = spark.range(500).select(F.lit(None).cast("long").alias("k"), "id")
    salted, _ = salt_hot_keys(large, spark.createDataFrame([(1, 2)], "k long, v long"), ["k"], salt="salt")
    assert salted.select("salt").distinct().count() > 100


def test_line_break_after_digits_is_no_number(spark):
    assert not spark.range(1).select(F.lit("12\n").rlike(INT_PATTERN)).first()[0]
    assert spark.range(1).select(F.lit("12").rlike(INT_PATTERN)).first()[0]


def test_empty_risk_columns_have_types(spark):
    from loanlake.plans.gold import LOAN_COLUMNS

    empty = null_risk(spark.createDataFrame([], ", ".join(f"{c} string" for c in LOAN_COLUMNS)))
    assert "void" not in {kind for _, kind in empty.dtypes}


def test_batch_whose_files_were_not_recorded_is_landed_once(spark, scratch, monkeypatch):
    columns, when = FEED_COLUMNS["loan_feed"], dt.datetime(2024, 1, 5, 12)
    schema = ", ".join(f"{c} string" for c in columns) + ", input_file string, file_modified timestamp"
    lines = spark.createDataFrame([(*["x"] * len(columns), name, when) for name in ("a.csv", "b.csv", "c.csv")], schema)

    def land(*visible):
        land_new_files(spark, lines.where(F.col("input_file").isin(*visible)), f"{scratch}/landing", columns)

    def stop(*_):
        raise InterruptedError

    land("a.csv")
    with monkeypatch.context() as patch:
        patch.setattr(landing, "_record_files", stop)
        with pytest.raises(InterruptedError):
            land("a.csv", "b.csv")
    land("a.csv", "b.csv", "c.csv")
    land("a.csv", "b.csv", "c.csv")
    assert sorted(r[0] for r in read_landing(spark, f"{scratch}/landing", columns).select("input_file").collect()) == ["a.csv", "b.csv", "c.csv"]


def test_loan_dated_far_ahead_meets_the_last_snapshot_once(spark):
    loans = spark.createDataFrame([(1, dt.date(9999, 12, 31)), (1, dt.date(2024, 2, 1)), (2, dt.date(2024, 2, 1))], "id int, date date")
    risk = spark.createDataFrame([(1, dt.date(2024, 1, 1), 50), (1, dt.date(2024, 3, 1), 70), (2, dt.date(2024, 3, 1), 90)], "id int, date date, score int")
    assert rows(asof_join(loans, risk, "id", "date", "date", ["score"])) == [
        (1, dt.date(2024, 2, 1), 50), (1, dt.date(9999, 12, 31), 70), (2, dt.date(2024, 2, 1), None)]


BRONZE_TYPES = ("date string, customerId string, monthly_salary int, health_score int, current_debt double, category string, "
                "InputFile string, FileModified timestamp")
WHEN = dt.datetime(2024, 4, 1)


def test_missing_value_loses_a_tie_in_a_later_batch(spark):
    # Two lines of one file that differ in the category only: text beats a missing one.
    missing = ("2024-03-01", "CUS00000000001", 100, 90, 1.0, None, "f.csv", WHEN)
    named = (*missing[:5], "BUSINESS", *missing[6:])
    bronze = spark.createDataFrame([missing, named], BRONZE_TYPES)
    lake = Lake.fresh(spark, "ties")
    for line in (missing, named):
        upsert_drivers_by_month(lake, "driver_sl", bronze, spark.createDataFrame([line], BRONZE_TYPES))
    got = lake.read("driver_sl").select(*SILVER_DRIVER)
    assert rows(got) == rows(silver_drivers(bronze)) and got.first()["category"] == "BUSINESS"


def test_months_are_rebuilt_after_a_run_that_wrote_half_of_them(spark, monkeypatch):
    old = [(f"2024-0{month}-01", "CUS00000000001", 100, 90, 1.0, "RETIRED", "a.csv", WHEN) for month in (1, 2, 3)]
    new = [(*line[:3], 110, *line[4:6], "b.csv", WHEN + dt.timedelta(days=1)) for line in old]
    bronze = spark.createDataFrame(old + new, BRONZE_TYPES)
    lake = Lake.fresh(spark, "months")
    upsert_drivers_by_month(lake, "driver_sl", spark.createDataFrame(old, BRONZE_TYPES), None)

    def half(table, df, column):
        write(table, df.where(F.col(column) == "2024-01-01"), column)
        raise InterruptedError

    write = lake.write_partitions
    with monkeypatch.context() as patch:
        patch.setattr(lake, "write_partitions", half)
        with pytest.raises(InterruptedError):
            upsert_drivers_by_month(lake, "driver_sl", bronze, spark.createDataFrame(new, BRONZE_TYPES))
    assert half_written(lake, "driver_sl")
    later = spark.createDataFrame(new[:1], BRONZE_TYPES)
    upsert_drivers_by_month(lake, "driver_sl", bronze, later)
    assert not half_written(lake, "driver_sl")
    assert rows(lake.read("driver_sl").select(*SILVER_DRIVER)) == rows(silver_drivers(bronze))
