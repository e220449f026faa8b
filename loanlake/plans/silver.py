"""Silver: cleaned, keyed tables built from bronze rows.

* Loans: numeric customer id (11 id characters), strict dd/MM/yyyy loan date,
  snake_case names; every loan kept, since loans have no id.
* Credit-risk snapshots ("drivers"): numeric id, ISO date, one row per
  (customer, date) with the latest file winning; missing salary filled with
  the minimum salary over all bronze rows, score with 100, debt (or NaN) with
  0, category with 'OTHERS'; ``flag`` is 'True' when the score is below the
  risk threshold of 100.
* Customers: numeric id (every character after the prefix), one row per id
  with the latest extract winning.

Deduplication keeps the greatest (file time, file path, values as text) per
key, so the result does not depend on how files were batched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import dmy_date, full_customer_id, iso_date, short_customer_id
from ..operators.latest import latest_per_key
from ..operators.merge import upsert
from ..schemas import CUSTOMER_RENAMES, FILE_TIME, SILVER_CUSTOMER, SILVER_DRIVER

# Values that replace missing credit-risk fields.
DEFAULT_SCORE = 100
DEFAULT_DEBT = 0.0
DEFAULT_CATEGORY = "OTHERS"
FILLED = ["monthly_salary", "health_score", "current_debt", "category"]
# Scores below this are flagged as risky.
RISK_THRESHOLD = 100


def silver_loans(bronze: DataFrame, keep_file_time: bool = False) -> DataFrame:
    """Silver loan rows from bronze loan rows."""
    extra = [F.col(FILE_TIME)] if keep_file_time else []
    return bronze.select(
        dmy_date("date").alias("date"),
        short_customer_id("customerId").alias("customer_id"),
        F.col("paymentPeriod").alias("payment_period"),
        F.col("loanAmount").alias("loan_amount"),
        F.col("currencyType").alias("currency_type"),
        F.col("evaluationChannel").alias("evaluation_channel"),
        "interest_rate",
        "InputFile",
        *extra,
    )


def typed_drivers(bronze: DataFrame) -> DataFrame:
    """Bronze credit-risk rows with numeric id and real date, before dedup and filling.

    Keeps the raw text of the values (``__raw_*``) for the tie-break order.
    """
    return bronze.select(
        iso_date("date").alias("date"),
        short_customer_id("customerId").alias("customer_id"),
        "monthly_salary", "health_score", "current_debt", "category", "InputFile", FILE_TIME,
        F.col("date").alias("__raw_date"), F.col("customerId").alias("__raw_id"),
    )


def driver_order() -> list[str | Column]:
    """Version order of a credit-risk row: file time, file path, then the values as text."""
    return [
        FILE_TIME, "InputFile", "__raw_date", "__raw_id",
        F.col("monthly_salary").cast("string"), F.col("health_score").cast("string"),
        F.col("current_debt").cast("string"), "category",
    ]


def latest_drivers(bronze: DataFrame) -> DataFrame:
    """One typed, unfilled credit-risk row per (customer_id, date), NULLs matching."""
    return latest_per_key(typed_drivers(bronze), ["customer_id", "date"], driver_order())


def min_salary(bronze: DataFrame) -> Column:
    """Lazy scalar: the least salary over all bronze credit-risk rows (NULL if none)."""
    return bronze.agg(F.min("monthly_salary").alias("m")).scalar()


def fill_drivers(rows: DataFrame, salary_floor: Column) -> DataFrame:
    """Fill missing credit-risk values and add the risk flag."""
    debt = F.col("current_debt")
    filled = rows.select(
        "date", "customer_id",
        F.coalesce(F.col("monthly_salary"), salary_floor.cast("int")).alias("monthly_salary"),
        F.coalesce(F.col("health_score"), F.lit(DEFAULT_SCORE)).alias("health_score"),
        F.when(debt.isNull() | F.isnan(debt), F.lit(DEFAULT_DEBT)).otherwise(debt).alias("current_debt"),
        F.coalesce(F.col("category"), F.lit(DEFAULT_CATEGORY)).alias("category"),
        "InputFile",
        *[c for c in (FILE_TIME, "unfilled", "__raw_date", "__raw_id") if c in rows.columns],
    )
    flag = F.when(F.col("health_score") < RISK_THRESHOLD, F.lit("True")).otherwise(F.lit("False"))
    return filled.withColumn("flag", flag)


def silver_drivers(bronze: DataFrame, keep_file_time: bool = False) -> DataFrame:
    """Silver credit-risk rows from all bronze credit-risk rows."""
    out = fill_drivers(latest_drivers(bronze), min_salary(bronze))
    return out.select(*SILVER_DRIVER, *([FILE_TIME] if keep_file_time else []))


def typed_customers(bronze: DataFrame) -> DataFrame:
    """Bronze customer rows with the numeric id and silver names (raw id kept for ordering)."""
    return bronze.select(
        full_customer_id("customerId").alias("customer_id"),
        *[F.col(src).alias(dst) for src, dst in CUSTOMER_RENAMES.items()],
        "InputFile", FILE_TIME,
        F.col("customerId").alias("__raw_id"),
    )


CUSTOMER_ORDER = [FILE_TIME, "InputFile", "__raw_id", *CUSTOMER_RENAMES.values()]


def silver_customers(bronze: DataFrame, keep_file_time: bool = False) -> DataFrame:
    """One silver customer row per customer_id (NULL one key), latest extract winning."""
    latest = latest_per_key(typed_customers(bronze), ["customer_id"], CUSTOMER_ORDER)
    return latest.select(*SILVER_CUSTOMER, *([FILE_TIME] if keep_file_time else []))


def upsert_customers(target: DataFrame, source: DataFrame) -> DataFrame:
    """Customer upsert: a matched row is replaced only from another, newer file.

    Both sides carry FileModified.  A rerun over the same file leaves the row
    as it is; a newer file replaces the whole row, NULLs included.
    """
    def newer_other_file(t, s):
        return (~t("InputFile").eqNullSafe(s("InputFile"))) & (
            F.struct(s(FILE_TIME), s("InputFile")) >= F.struct(t(FILE_TIME), t("InputFile")))

    return upsert(target, source, ["customer_id"], null_safe=True, update_if=newer_other_file)


def current_customers(bronze: DataFrame) -> DataFrame:
    """Current row per non-NULL customer_id, keeping FileModified and the raw id.

    Used by reports that look customers up by id.
    """
    rows = typed_customers(bronze)
    latest = latest_per_key(rows.where(F.col("customer_id").isNotNull()), ["customer_id"], CUSTOMER_ORDER)
    return latest.withColumnRenamed("__raw_id", "customerId")


def upsert_drivers(target: DataFrame | None, batch_bronze: DataFrame, salary_floor: Column) -> DataFrame:
    """Next silver credit-risk table after upserting a batch of bronze rows.

    Rows match on (customer_id, date), NULLs matching NULLs, and the version
    from the later file wins, ties by the values as text.  The stored table
    keeps what a row held before filling (``unfilled``, ``__raw_date``,
    ``__raw_id``), so ties fall the same way however files were batched, and
    an imputed salary follows ``salary_floor`` (the minimum over all bronze
    rows) whenever it changes.
    """
    rows = typed_drivers(batch_bronze)
    if target is not None:
        rows = target.select(*[c for c in rows.columns if c not in FILLED], "unfilled.*").unionByName(rows)
    latest = latest_per_key(rows, ["customer_id", "date"], driver_order())
    return fill_drivers(latest.withColumn("unfilled", F.struct(*FILLED)), salary_floor)


SNAPSHOT_MONTH = "snapshot_month"
SALARY_FLOOR = "salary_floor"


def half_written(lake, table: str) -> bool:
    """True when the last upsert by month stopped before all its months were written."""
    state = f"{table}_written"
    return lake.exists(state) and not lake.read(state).first()["complete"]


def _mark_written(lake, table: str, complete: bool) -> None:
    lake.overwrite(f"{table}_written", lake.spark.range(0, 1, 1, 1).select(F.lit(complete).alias("complete")))


def upsert_drivers_by_month(lake, table: str, bronze: DataFrame, batch: DataFrame | None) -> None:
    """Upsert credit-risk rows into a silver table partitioned by snapshot month.

    ``bronze`` is every bronze credit-risk row (for the salary minimum) and
    ``batch`` the bronze rows to apply (None: rebuild from all of ``bronze``).
    Only the months the batch touches are rewritten.  Every row stores the
    minimum it was imputed with (``salary_floor``); when the minimum over all
    bronze rows changes, every month is rewritten so imputed salaries follow
    it.  Months are replaced one by one, so the table is marked while that
    goes on; after a run that died meanwhile it is rebuilt from ``bronze``.
    The set of months in a batch is collected to the driver: it is bounded by
    the calendar, not by the data.
    """
    floor_value = bronze.agg(F.min("monthly_salary").alias("m")).first()["m"]
    floor = F.lit(floor_value).cast("int")
    if batch is None or not lake.exists(table) or half_written(lake, table):
        source, target = bronze, None
    else:
        source, target = batch, lake.read(table)
        if target.select(SALARY_FLOOR).first()[0] == floor_value:
            months = [r[0] for r in typed_drivers(source).select(F.trunc("date", "month")).distinct().collect()]
            month = F.col(SNAPSHOT_MONTH)
            touched = month.isin([m for m in months if m is not None])
            if None in months:
                touched = touched | month.isNull()
            target = target.where(touched)
    rows = upsert_drivers(target, source, floor)
    _mark_written(lake, table, False)
    lake.write_partitions(table, rows.withColumn(SALARY_FLOOR, floor)
                                     .withColumn(SNAPSHOT_MONTH, F.trunc("date", "month")), SNAPSHOT_MONTH)
    _mark_written(lake, table, True)
