"""Landing jobs: copy source data into landing folders as quoted CSV.

These are the copy steps in front of the loads.  Each writes CSV with a
header line, every field quoted and backslash as the escape character, and
copies a source file only once (files already in the landing folder are
skipped).  Blanks are written as they are; NULL and the empty string both
land as ``""`` and read back as NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import text_or_bool
from ..schemas import CUSTOMER_FEED, DRIVER_FEED, INPUT_FILE, LOAN_FEED
from ..sources.feeds import CSV_OPTIONS
from ..sources.lake import Lake
from ..sources.landing import SOURCE_FILE, land_new_files
from . import inputs


def extract_customers(source: DataFrame) -> DataFrame:
    """Customer table rows as landed text: columns by name, ``is_active`` as 'True'/'False'."""
    return source.select(*CUSTOMER_FEED[:-1], text_or_bool("is_active").alias("is_active"))


def write_extract(rows: DataFrame, folder: str, run_time: dt.datetime) -> str:
    """Write one extract under a new name for this run; returns its path."""
    path = f"{folder}/customer_extract_{run_time.strftime('%Y%m%dT%H%M%S%f')}"
    (rows.write.options(**CSV_OPTIONS).option("quoteAll", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
    return path


def land_customer_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the whole customer table and land it as a new quoted CSV extract."""
    lake = Lake.fresh(spark, "land_customers")
    rows = extract_customers(inputs.customer_source(spark, tables_dir))
    write_extract(rows, f"{lake.root}/landing/customer_raw", dt.datetime.now())
    return rows


def land_loan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy every line of the landed loan CSV files into the raw landing folder."""
    lake = Lake.fresh(spark, "land_loans")
    lines = inputs.loan_lines(spark, tables_dir).where(F.col(INPUT_FILE).endswith("csv"))
    landed = land_new_files(spark, lines, f"{lake.root}/landing/loan_transactions", LOAN_FEED, fmt="csv")
    return landed.select(*LOAN_FEED, SOURCE_FILE)


def land_driver_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the credit-risk snapshot feed as-is."""
    lake = Lake.fresh(spark, "land_drivers")
    lines = inputs.driver_lines(spark, tables_dir)
    landed = land_new_files(spark, lines, f"{lake.root}/landing/customer_driver", DRIVER_FEED, fmt="csv")
    return landed.select(*DRIVER_FEED, SOURCE_FILE)
