"""Shared inputs of the jobs: landed feeds and the silver views derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.bookmarks import normalize_bookmarks
from ..plans.bronze import type_customer_lines, type_driver_lines, type_loan_lines
from ..plans.silver import current_customers, silver_drivers, silver_loans
from ..schemas import FILE_MODIFIED, INPUT_FILE, LOAN_REGISTER_FEED
from ..sources.feeds import read_feed_table, read_table


def loan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_table(spark, tables_dir, "loan_feed")


def driver_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_table(spark, tables_dir, "driver_feed")


def customer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_table(spark, tables_dir, "customer_feed")


def register_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines of the loan register, whose loans have an id."""
    return read_table(spark, tables_dir, "loan_register_feed").select(
        *LOAN_REGISTER_FEED, INPUT_FILE, F.col(FILE_MODIFIED).cast("timestamp").alias(FILE_MODIFIED))


def stored_bookmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_bookmarks(read_table(spark, tables_dir, "load_watermarks"))


def customer_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_source")


def signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact details as visitors typed them into the web page."""
    return read_table(spark, tables_dir, "online_signups")


def loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver loans over every landed loan line."""
    return silver_loans(type_loan_lines(loan_lines(spark, tables_dir)))


def risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver credit-risk rows over every landed snapshot line."""
    return silver_drivers(type_driver_lines(driver_lines(spark, tables_dir)))


def customers_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customer row per non-NULL numeric id (with file_modified as FileModified)."""
    return current_customers(type_customer_lines(customer_lines(spark, tables_dir)))
