"""Jobs on the loan register, whose loans have an id, and on quarantined loans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import month_start
from ..functions.repayment import is_finite
from ..plans.register import REGISTERED_LOAN, landed_line, loan_values, upsert_register
from ..plans.repair import repair_loans
from ..schemas import FILE_MODIFIED, INPUT_FILE, LOAN_FEED, SILVER_LOAN
from ..sources.lake import Lake
from . import inputs
from .quality import quarantine_loans


def loan_register_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the register's files in two runs into a silver table that holds each loan once, in its newest version."""
    lake = Lake.fresh(spark, "loan_register")
    lines = inputs.register_lines(spark, tables_dir)
    middle = lines.select(F.timestamp_micros(F.avg(F.unix_micros(FILE_MODIFIED)).cast("long"))).scalar()
    early = F.coalesce(F.col(FILE_MODIFIED) <= middle, F.lit(False))
    for delivery in (lines.where(early), lines.where(~early)):
        lake.create_or_merge("register_sl", upsert_register(None, delivery), lambda table, _, new=delivery: upsert_register(table, new))
    return lake.read("register_sl").select(*REGISTERED_LOAN)


def loan_restatement_report(spark: SparkSession, tables_dir: str, moment: dt.datetime = dt.datetime(2024, 10, 1)) -> DataFrame:
    """Monthly loan figures as known at a past moment and today, and what late loans and corrections changed."""
    line = landed_line()
    versions = inputs.register_lines(spark, tables_dir).groupBy("loan_id").agg(
        F.max(line).alias("now"), F.max(F.when(F.col(FILE_MODIFIED) < F.lit(moment).cast("timestamp"), line)).alias("then"))
    # One row for what a loan is today and one for what it was.
    known = versions.select(F.explode(F.array(
        F.struct(F.lit(True).alias("today"), F.isnull("then").alias("late"), F.col("now").alias("line")),
        F.struct(F.lit(False).alias("today"), F.lit(False).alias("late"), F.col("then").alias("line")))).alias("v")).select("v.*").where("line is not null")
    loans = known.select("today", "late", *loan_values("line")).withColumn("amount", F.when(is_finite("loan_amount"), F.col("loan_amount")).otherwise(0.0))

    def total(rows: str):
        return F.coalesce(F.sum(F.when(F.expr(rows), F.col("amount"))), F.lit(0.0))

    sums = loans.groupBy(month_start("date").alias("month"), "currency_type").agg(
        F.count_if(~F.col("today")).alias("loans_then"), total("not today").alias("amount_then"),
        F.count_if("today").alias("loans_now"), total("today").alias("amount_now"), total("late").alias("late_amount"))
    return sums.withColumn("corrected_amount", F.col("amount_now") - F.col("amount_then") - F.col("late_amount"))


def quarantined_loan_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine loan lines, then repair and load those that are wrong only in form; returns the repaired loans."""
    lake = Lake.fresh(spark, "loan_repair")
    checked = quarantine_loans(inputs.loan_lines(spark, tables_dir)).where(F.size("reasons") > 0)
    lake.overwrite("loan_quarantine", checked.select(INPUT_FILE, *LOAN_FEED, "reasons"))
    repair_loans(lake)
    if not lake.exists("transactions_sl"):
        return spark.createDataFrame([], checked.select(F.struct(INPUT_FILE, *LOAN_FEED).alias("line"), "reasons").select(*loan_values("line"), "reasons").schema)
    return lake.read("transactions_sl").select(*SILVER_LOAN, "reasons")
