"""CSV landing round trips, file-time filtering and JDBC range predicates."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from loanlake.schemas import DRIVER_FEED
from loanlake.sources import lake
from loanlake.sources.feeds import read_landed_csv
from loanlake.sources.jdbc import numbered_id_bounds, range_predicates
from loanlake.sources.landing import land_new_files, read_landing

from .conftest import rows

T1, T2 = dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 1)


def driver_lines(spark):
    # Made-up snapshot lines with awkward text: quotes, commas, a backslash, blanks, NULL and empty text.
    return spark.createDataFrame([
        ("2024-05-15", "CUS00000000001", " 4500", "99", "NaN", 'SELF "EMPLOYED", x\\y', "d1.txt", T1),
        ("2024-05-15", None, "", "100", "12.50", "RETIRED ", "d1.txt", T1),
        ("2024-06-15", "CUS00000000002", "3000", None, "0.00", "Şahin", "d2.txt", T2),
    ], "date string, customerId string, monthly_salary string, health_score string, current_debt string, "
       "category string, input_file string, file_modified timestamp")


def test_csv_landing_round_trip_and_copy_once(spark, scratch):
    folder = f"{scratch}/landing"
    lines = driver_lines(spark)
    first = land_new_files(spark, lines, folder, DRIVER_FEED, fmt="csv")
    assert first.count() == 3
    again = land_new_files(spark, lines, folder, DRIVER_FEED, fmt="csv")
    assert again.count() == 0
    back = read_landing(spark, folder, DRIVER_FEED, fmt="csv")
    expected = [tuple(None if v == "" else v for v in r) for r in rows(lines)]
    assert rows(back) == sorted(expected, key=lambda t: [(v is not None, str(v)) for v in t])
    text = "".join(open(os.path.join(root, f)).read() for root, _, files in os.walk(folder)
                   for f in files if f.endswith(".csv"))
    assert '"SELF \\"EMPLOYED\\", x\\\\y"' in text and text.startswith('"date"')


def test_parquet_landing_is_exact(spark, scratch):
    folder = f"{scratch}/landing"
    lines = driver_lines(spark)
    land_new_files(spark, lines.where(F.col("file_modified") == T1), folder, DRIVER_FEED)
    land_new_files(spark, lines, folder, DRIVER_FEED)
    assert rows(read_landing(spark, folder, DRIVER_FEED)) == rows(lines)


def test_landing_keeps_months_open_instead_of_sorting_lines(spark, scratch, monkeypatch):
    spark.sql(f"CREATE TABLE by_month (x bigint, month bigint) USING parquet PARTITIONED BY (month) LOCATION '{scratch}/by_month'")

    def write_plan():
        return spark.sql("EXPLAIN INSERT INTO by_month SELECT id, id % 3 FROM range(9)").first()[0]

    plans, write = [], DataFrameWriter.parquet

    def noting_plan(writer, *args, **kwargs):
        plans.append(write_plan())
        write(writer, *args, **kwargs)

    try:
        monkeypatch.setattr(DataFrameWriter, "parquet", noting_plan)
        land_new_files(spark, driver_lines(spark), f"{scratch}/landing", DRIVER_FEED)
        lines_written, files_recorded = plans
        assert "Sort" not in lines_written
        assert "Sort" in files_recorded and "Sort" in write_plan()  # the session's own setting is back
    finally:
        spark.sql("DROP TABLE by_month")


def test_landing_more_months_than_open_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(lake, "OPEN_PARTITIONS", 2)
    # Made-up lines of five monthly files in turn, some repeated, with NULL and empty values.
    lines = spark.range(0, 60, 1, 1).select(
        *[F.when(F.col("id") % 7 == i, None).when(F.col("id") % 11 == i, "").otherwise((F.col("id") % 20).cast("string")).alias(c)
          for i, c in enumerate(DRIVER_FEED)],
        F.format_string("d%d.txt", F.col("id") % 5).alias("input_file"),
        F.add_months(F.lit(T1), (F.col("id") % 5).cast("int")).cast("timestamp").alias("file_modified"))
    for fmt in ("parquet", "csv"):
        land_new_files(spark, lines, f"{scratch}/{fmt}", DRIVER_FEED, fmt=fmt)
        expected = lines.replace("", None) if fmt == "csv" else lines
        assert rows(read_landing(spark, f"{scratch}/{fmt}", DRIVER_FEED, fmt=fmt)) == rows(expected)


def test_landed_csv_lineage_and_modified_after(spark, scratch):
    folder = f"{scratch}/feed"
    os.makedirs(folder)
    for name, stamp, body in [("a.csv", T1, "x\n1\n2\n"), ("b.csv", T2, "x\n3\n")]:
        path = os.path.join(folder, name)
        with open(path, "w") as fh:
            fh.write(body)
        os.utime(path, (stamp.timestamp(), stamp.timestamp()))
    everything = read_landed_csv(spark, folder, ["x"])
    assert sorted(r.x for r in everything.collect()) == ["1", "2", "3"]
    assert {os.path.basename(r.input_file) for r in everything.collect()} == {"a.csv", "b.csv"}
    later = read_landed_csv(spark, folder, ["x"], modified_after=T1)
    assert [r.x for r in later.collect()] == ["3"]  # a file modified exactly at the bookmark is not new


def test_jdbc_range_predicates_cover_every_key_once():
    bounds = numbered_id_bounds("CUS", 11, 1000, 4)
    preds = range_predicates("customerId", bounds)
    assert len(preds) == len(bounds) + 2
    keys = ["CUS00000000000", "CUS00000000250", "CUS00000000999", "ABC", "ZZZ", None]

    def holds(pred, key):
        if pred.endswith("IS NULL"):
            return key is None
        if key is None:
            return False
        ok = True
        for part in pred.split(" AND "):
            op, value = part.split(" ")[1], part.split(" ")[2].strip("'")
            ok &= key < value if op == "<" else key >= value
        return ok

    for key in keys:
        assert sum(holds(p, key) for p in preds) == 1


def _write(folder, name, text, stamp=T1):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)
    os.utime(path, (stamp.timestamp(), stamp.timestamp()))
    return path


def test_typed_csv_binds_by_position_and_nulls_bad_fields(spark, scratch):
    from loanlake.sources.feeds import read_typed_csv

    folder = f"{scratch}/typed"
    # Made-up snapshot lines: a header that differs from the schema, a bad int, a short and a long line.
    _write(folder, "a.txt", "d,id,salary\n2024-01-15,CUS00000000001,2.5\n2024-01-15,CUS00000000002\n"
                            "2024-01-15,CUS00000000003, 7,extra\n2024-01-15,CUS00000000004,4500\n")
    got = read_typed_csv(spark, folder, "date string, customerId string, monthly_salary int")
    assert sorted((r.customerId, r.monthly_salary) for r in got.collect()) == [
        ("CUS00000000001", None), ("CUS00000000002", None), ("CUS00000000003", None), ("CUS00000000004", 4500)]
    assert {os.path.basename(r.InputFile) for r in got.collect()} == {"a.txt"}


def test_glob_scan_reads_csv_files_in_subfolders_only(spark, scratch):
    folder = f"{scratch}/glob"
    _write(folder, "2024/01/loans_1.csv", "x\n1\n")
    _write(folder, "2024/02/loans_2.csv", "x\n2\n")
    _write(folder, "2024/02/notes.txt", "x\n3\n")
    got = read_landed_csv(spark, folder, ["x"], path_glob="*csv")
    assert sorted(r.x for r in got.collect()) == ["1", "2"]


def test_inferred_csv_read_for_exploration(spark, scratch):
    from loanlake.sources.feeds import read_csv_inferred

    path = _write(f"{scratch}/infer", "a.csv", "n,x,flag\n1,1.5,true\n2,NaN,false\n")
    got = read_csv_inferred(spark, path)
    assert [(f.name, f.dataType.simpleString()) for f in got.schema.fields] == [
        ("n", "int"), ("x", "double"), ("flag", "boolean")]
