"""Jobs that build and maintain the bronze, silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.features import features_from_state, fold_feature_state
from ..plans.audit import row_digest, unchanged
from ..plans.bookmarks import (
    EPOCH,
    PROCESSES,
    Bookmarks,
    advanced_bookmarks,
    pending_summary,
)
from ..plans.bronze import (
    customer_load,
    driver_load,
    latest_customer_lines,
    loan_load,
    type_customer_lines,
    type_driver_lines,
    type_loan_lines,
)
from ..plans.gold import loan_detail, loan_feature_state, risk_sums
from ..plans.medallion import TABLE_COLUMNS, Medallion, replay_by_landing_day
from ..plans.retraction import withdraw_loan_files
from ..plans.silver import silver_customers, silver_drivers, silver_loans, upsert_drivers, min_salary
from ..schemas import (
    BRONZE_CUSTOMER,
    BRONZE_DRIVER,
    BRONZE_LOAN,
    CUSTOMER_PROCESS,
    DRIVER_PROCESS,
    FEATURES,
    FILE_MODIFIED,
    LOAN_DETAIL,
    LOAN_PROCESS,
    SILVER_CUSTOMER,
    SILVER_DRIVER,
    SILVER_LOAN,
)
from ..sources.lake import Lake
from . import inputs


def _store_with_bookmarks(spark: SparkSession, tables_dir: str, name: str) -> tuple[Lake, Bookmarks]:
    """A fresh store whose bookmark table starts as the stored bookmarks."""
    lake = Lake.fresh(spark, name)
    marks = Bookmarks(lake)
    marks.setup(processes=[], seed=inputs.stored_bookmarks(spark, tables_dir))
    return lake, marks


def _feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        "customer_feed": inputs.customer_lines(spark, tables_dir),
        "driver_feed": inputs.driver_lines(spark, tables_dir),
        "loan_feed": inputs.loan_lines(spark, tables_dir),
    }


# -- bookmarks ----------------------------------------------------------------

def watermark_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookmark table after setup over the stored bookmarks (idempotent)."""
    lake = Lake.fresh(spark, "watermark_setup")
    marks = Bookmarks(lake)
    marks.setup(PROCESSES, EPOCH, seed=inputs.stored_bookmarks(spark, tables_dir))
    return marks.setup(PROCESSES, EPOCH)


def _process_feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    feeds = _feeds(spark, tables_dir)
    return {CUSTOMER_PROCESS: feeds["customer_feed"], DRIVER_PROCESS: feeds["driver_feed"],
            LOAN_PROCESS: feeds["loan_feed"]}


def pending_rows_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, files and newest file time each feed would load now."""
    return pending_summary(_process_feeds(spark, tables_dir), inputs.stored_bookmarks(spark, tables_dir))


def watermark_advance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's bookmark after loading every pending file."""
    return advanced_bookmarks(_process_feeds(spark, tables_dir), inputs.stored_bookmarks(spark, tables_dir))


# -- bronze -------------------------------------------------------------------

def _nothing(typed: DataFrame, columns: list[str]) -> DataFrame:
    """An empty result with the table's columns and types (no new file was found)."""
    return typed.select(*columns).where(F.lit(False))


def bronze_loan_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new loan files to transactions_bz and advance the bookmark; returns the batch."""
    lake, marks = _store_with_bookmarks(spark, tables_dir, "bronze_loan_load")
    lines = inputs.loan_lines(spark, tables_dir)
    result = loan_load(lake, marks, lines, LOAN_PROCESS).run()
    if not result.loaded:
        return _nothing(type_loan_lines(lines), BRONZE_LOAN)
    return lake.read_batch("transactions_bz", result.batch).select(*BRONZE_LOAN)


def bronze_driver_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new credit-risk files to driver_bz and advance the bookmark; returns the batch."""
    lake, marks = _store_with_bookmarks(spark, tables_dir, "bronze_driver_load")
    lines = inputs.driver_lines(spark, tables_dir)
    result = driver_load(lake, marks, lines, DRIVER_PROCESS).run()
    if not result.loaded:
        return _nothing(type_driver_lines(lines), BRONZE_DRIVER)
    return lake.read_batch("driver_bz", result.batch).select(*BRONZE_DRIVER)


def bronze_customer_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert new customer extract files into customer_bz on the raw id text."""
    lake, marks = _store_with_bookmarks(spark, tables_dir, "bronze_customer_load")
    lines = inputs.customer_lines(spark, tables_dir)
    result = customer_load(lake, marks, lines, CUSTOMER_PROCESS).run()
    if not result.loaded:
        return _nothing(type_customer_lines(lines), BRONZE_CUSTOMER)
    return lake.read("customer_bz").select(*BRONZE_CUSTOMER)


def bronze_load_retry_after_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A loan load that stops after its write, then runs again: no row is duplicated."""
    lake, marks = _store_with_bookmarks(spark, tables_dir, "bronze_load_retry")
    lines = inputs.loan_lines(spark, tables_dir)
    first = loan_load(lake, marks, lines, LOAN_PROCESS)
    first.write()  # the job stops here, before its bookmark moves
    loan_load(lake, marks, lines, LOAN_PROCESS).run()
    if not lake.exists("transactions_bz"):
        return _nothing(type_loan_lines(lines), BRONZE_LOAN)
    return lake.read("transactions_bz").select(*BRONZE_LOAN)


def rows_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per source file in each bronze table after a full load."""
    customers = latest_customer_lines(type_customer_lines(inputs.customer_lines(spark, tables_dir)))
    parts = [
        customers.select(F.lit("customer_bz").alias("table_name"), "InputFile"),
        inputs.driver_lines(spark, tables_dir).select(F.lit("driver_bz").alias("table_name"),
                                                      F.col("input_file").alias("InputFile")),
        inputs.loan_lines(spark, tables_dir).select(F.lit("transactions_bz").alias("table_name"),
                                                    F.col("input_file").alias("InputFile")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("table_name", "InputFile").agg(F.count(F.lit(1)).alias("row_count"))


# -- silver -------------------------------------------------------------------

def silver_loans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """transactions_sl rebuilt from every landed loan line."""
    lake = Lake.fresh(spark, "silver_loans")
    lake.overwrite("transactions_sl", inputs.loans(spark, tables_dir))
    return lake.read("transactions_sl").select(*SILVER_LOAN)


def silver_drivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """driver_sl upserted from every landed credit-risk line."""
    lake = Lake.fresh(spark, "silver_drivers")
    bronze = type_driver_lines(inputs.driver_lines(spark, tables_dir))
    lake.overwrite("driver_sl", upsert_drivers(None, bronze, min_salary(bronze)))
    return lake.read("driver_sl").select(*SILVER_DRIVER)


def silver_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """customer_sl upserted from every landed customer line."""
    lake = Lake.fresh(spark, "silver_customers")
    bronze = type_customer_lines(inputs.customer_lines(spark, tables_dir))
    lake.overwrite("customer_sl", silver_customers(bronze, keep_file_time=True))
    return lake.read("customer_sl").select(*SILVER_CUSTOMER)


# -- gold ---------------------------------------------------------------------

def gold_loan_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """aggLoanTrx: every silver loan with every risk row of its customer."""
    lake = Lake.fresh(spark, "gold_loan_detail")
    lake.overwrite("aggLoanTrx", loan_detail(inputs.loans(spark, tables_dir), inputs.risk(spark, tables_dir)))
    return lake.read("aggLoanTrx").select(*LOAN_DETAIL)


def gold_loan_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """feature_loan_trx over the gold loan detail."""
    lake = Lake.fresh(spark, "gold_loan_features")
    lake.overwrite("feature_loan_trx", loan_features_query(spark, tables_dir))
    return lake.read("feature_loan_trx").select(*FEATURES)


def loan_features_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan features as one lazy plan, no table written (the flagship query)."""
    return features_from_state(loan_feature_state(inputs.loans(spark, tables_dir), risk_sums(inputs.risk(spark, tables_dir))))


def feature_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored features up to the loan bookmark, then a batch of later files folded in."""
    lake = Lake.fresh(spark, "feature_refresh")
    marks = inputs.stored_bookmarks(spark, tables_dir)
    cut = (marks.where(F.col("process_name") == LOAN_PROCESS)
                .agg(F.max("watermark_time").alias("w")).scalar())
    # The risk rows are fixed for both steps: added up and stored once.
    lake.overwrite("risk_sums", risk_sums(inputs.risk(spark, tables_dir)))
    sums = lake.read("risk_sums")
    lines = inputs.loan_lines(spark, tables_dir)
    old = F.coalesce(F.col(FILE_MODIFIED) <= cut, F.lit(False))

    def state_of(selected):
        return loan_feature_state(silver_loans(type_loan_lines(selected)), sums)

    lake.overwrite("feature_loan_trx", state_of(lines.where(old)))
    folded = fold_feature_state(lake.read("feature_loan_trx"), state_of(lines.where(~old)))
    lake.overwrite("feature_loan_trx", folded)
    return features_from_state(lake.read("feature_loan_trx"))


# -- end to end ---------------------------------------------------------------

def medallion_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A first full run from landed files to the loan feature table."""
    flow = Medallion(Lake.fresh(spark, "medallion"))
    flow.run(_feeds(spark, tables_dir))
    return flow.table("feature_loan_trx")


def loan_file_retraction(spark: SparkSession, tables_dir: str, path_part: str = "/recopy/") -> DataFrame:
    """Load loans and risk rows, withdraw the loan files with ``path_part`` in their path; returns the corrected features."""
    flow = Medallion(Lake.fresh(spark, "retraction"))
    feeds = _feeds(spark, tables_dir)
    flow.run({feed: feeds[feed] for feed in ("driver_feed", "loan_feed")})
    withdraw_loan_files(flow, path_part)
    return flow.table("feature_loan_trx")


def medallion_rerun_no_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the load twice over the same files; report per table whether anything changed."""
    flow = Medallion(Lake.fresh(spark, "medallion_rerun"))
    feeds = _feeds(spark, tables_dir)
    flow.run(feeds)
    # The first run's tables, pinned to the files they have now (nothing is copied).
    first = {name: flow.table(name, pinned=True) for name in TABLE_COLUMNS}
    digests = {name: row_digest(table) for name, table in first.items()}
    results = flow.run(feeds)
    if any(r.loaded for r in results.values()):
        raise RuntimeError("second run read files")
    rows = []
    for name in TABLE_COLUMNS:
        table = flow.table(name)
        digest = row_digest(table)
        rows.append((name, digests[name][0], digest[0], unchanged(first[name], digests[name], table, digest)))
    return spark.createDataFrame(rows, "table_name string, rows_after_first bigint, rows_after_second bigint, "
                                       "unchanged boolean")


def backfill_replay_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver every landed file one landing day at a time, loading after each day.

    Starts from empty tables and bookmarks at the epoch and returns the final
    loan feature table, which equals one load over all files.  There is one
    full load per landing day, so the run time grows with the number of days.
    """
    feeds = _feeds(spark, tables_dir)
    flow = Medallion(Lake.fresh(spark, "backfill"))
    replay_by_landing_day(flow, feeds)
    return flow.table("feature_loan_trx")
