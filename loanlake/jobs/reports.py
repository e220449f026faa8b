"""Analytic reports over silver loans and credit-risk rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import day_of, dmy_date, month_start
from ..operators.features import loan_features
from ..operators.topk import top_k_per_group
from ..plans.gold import as_of_loan_detail
from ..plans.silver import latest_drivers
from ..plans.bronze import type_driver_lines
from ..schemas import FILE_MODIFIED
from . import inputs

# Size of the distinct-borrower sketch: 2**14 registers, a relative error under 1%.
SKETCH_BITS = 14
# Accuracy of the quantile sketch: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def _nan_to_null(c: str):
    return F.when(~F.isnan(F.col(c)), F.col(c))


def customer_loan_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borrowing per customer and currency over all silver loans."""
    return inputs.loans(spark, tables_dir).groupBy("customer_id", "currency_type").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("loan_amount").alias("total_amount"),
        F.max("loan_amount").alias("max_amount"),
        F.avg("interest_rate").alias("avg_rate"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def monthly_loan_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly loan count and amount by currency and channel."""
    loans = inputs.loans(spark, tables_dir).withColumn("month", month_start("date"))
    return loans.groupBy("month", "currency_type", "evaluation_channel").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("loan_amount").alias("total_amount"),
        F.avg("interest_rate").alias("avg_rate"),
    )


def rows_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver loans per parsed loan date (unparsable dates as one NULL group)."""
    lines = inputs.loan_lines(spark, tables_dir)
    return (lines.select(dmy_date("date").alias("date"))
                 .groupBy("date").agg(F.count(F.lit(1)).alias("loan_count")))


def top_borrowers(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k customers with the largest total loan amount in each currency."""
    loans = inputs.loans(spark, tables_dir).where(
        F.col("currency_type").isNotNull() & F.col("customer_id").isNotNull())
    totals = loans.groupBy("currency_type", "customer_id").agg(
        F.sum("loan_amount").alias("total_amount"), F.count(F.lit(1)).alias("loans"),
    ).where(F.col("total_amount").isNotNull())
    ranked = top_k_per_group(totals, ["currency_type"],
                             [F.col("total_amount").desc(), F.col("customer_id").asc()], k,
                             spread_by="customer_id")
    return ranked.select("currency_type", "rank", "customer_id", "total_amount", "loans")


def first_loan_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New borrowers per month of first loan, with their first-month lines and amount.

    Loans are first reduced per (customer, month) - a partial aggregate that
    collapses a hot customer's lines map-side - and each customer's first
    month is then the least month of that small per-customer set, with no
    join back to the loans.
    """
    loans = inputs.loans(spark, tables_dir).where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    monthly = loans.groupBy("customer_id", month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("loan_amount").alias("amount"))
    first = monthly.groupBy("customer_id").agg(F.min(F.struct("month", "lines", "amount")).alias("f"))
    return first.groupBy(F.col("f.month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("borrowers"),
        F.sum("f.lines").alias("first_month_loans"),
        F.sum("f.amount").alias("first_month_amount"),
    )


def file_arrival_lag(spark: SparkSession, tables_dir: str, late_after_days: int = 30) -> DataFrame:
    """Per loan file: how far its loan dates lag the file's landing."""
    lines = inputs.loan_lines(spark, tables_dir)
    lag = F.datediff(day_of(FILE_MODIFIED), dmy_date("date"))
    return lines.select("input_file", FILE_MODIFIED, lag.alias("lag")).groupBy("input_file").agg(
        F.max(FILE_MODIFIED).alias("file_modified"),
        F.count(F.lit(1)).alias("lines"),
        F.count("lag").alias("dated_lines"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("avg_lag"),
        F.count(F.when(F.col("lag") > late_after_days, 1)).alias("late_lines"),
    )


def late_loan_arrivals(spark: SparkSession, tables_dir: str, lateness_days: int = 30) -> DataFrame:
    """Loan lines that landed more than ``lateness_days`` after their loan date."""
    lines = inputs.loan_lines(spark, tables_dir)
    out = lines.select(
        "input_file", "customerId",
        dmy_date("date").alias("loan_date"),
        day_of(FILE_MODIFIED).alias("landed_date"),
    ).withColumn("days_late", F.datediff("landed_date", "loan_date"))
    return out.where(F.col("loan_date").isNotNull() & (F.col("days_late") > lateness_days))


def rate_median_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and spread of interest rates per term and channel.

    ``median`` is Spark's exact percentile: its per-group state is a count
    per distinct value, so it is bounded by the number of distinct rates, not
    by the number of loans, and it merges partially before the shuffle.
    """
    rate = _nan_to_null("interest_rate")
    loans = inputs.loans(spark, tables_dir).withColumn("rate", rate)
    return loans.groupBy("payment_period", "evaluation_channel").agg(
        F.count("rate").alias("loans"),
        F.median("rate").alias("median_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.stddev_samp("rate").alias("stddev_rate"),
    )


def approx_loan_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of loan amount per currency and term."""
    loans = inputs.loans(spark, tables_dir).withColumn("amount", _nan_to_null("loan_amount"))
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    out = loans.groupBy("currency_type", "payment_period").agg(F.count("amount").alias("loans"), q.alias("q"))
    return out.select("currency_type", "payment_period", "loans",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def approx_distinct_borrowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct borrowers per loan feature group.

    One sketch per group, merged map-side, so no (group, customer) pairs are
    shuffled.  The sketch counts small groups exactly.
    """
    sketch = F.hll_sketch_agg("customer_id", SKETCH_BITS)
    return inputs.loans(spark, tables_dir).groupBy("date", "payment_period", "currency_type", "evaluation_channel").agg(
        F.count(F.lit(1)).alias("loans"),
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("borrowers"),
    )


def latest_risk_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's most recent credit-risk snapshot."""
    from ..operators.latest import latest_per_key

    risk = inputs.risk(spark, tables_dir).where(F.col("customer_id").isNotNull())
    latest = latest_per_key(risk, ["customer_id"], ["date"])
    return latest.select("customer_id", F.col("date").alias("as_of_date"), "monthly_salary", "health_score",
                         "current_debt", "category", "flag")


def driver_snapshot_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in salary, score, debt and flag between consecutive snapshots of a customer."""
    risk = inputs.risk(spark, tables_dir).where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    w = Window.partitionBy("customer_id").orderBy("date")
    prev = {c: F.lag(c).over(w) for c in ["date", "monthly_salary", "health_score", "current_debt", "flag"]}
    out = risk.select(
        "customer_id", "date",
        prev["date"].alias("prev_date"),
        (F.col("monthly_salary") - prev["monthly_salary"]).alias("salary_change"),
        (F.col("health_score") - prev["health_score"]).alias("score_change"),
        (F.col("current_debt") - prev["current_debt"]).alias("debt_change"),
        (F.col("flag") != prev["flag"]).alias("flag_changed"),
    )
    return out.where(F.col("prev_date").isNotNull())


def category_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit risk per snapshot date and employment category."""
    risk = inputs.risk(spark, tables_dir)
    return risk.groupBy("date", "category").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("flag") == "True", 1)).alias("flagged"),
        F.avg("monthly_salary").alias("avg_salary"),
        F.avg("health_score").alias("avg_score"),
        F.sum("current_debt").alias("total_debt"),
    )


def driver_imputation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many silver credit-risk values were imputed, per column, and with what."""
    bronze = type_driver_lines(inputs.driver_lines(spark, tables_dir))
    rows = latest_drivers(bronze)
    floor = bronze.agg(F.min("monthly_salary").alias("m")).scalar()
    debt = F.col("current_debt")
    counts = rows.agg(
        F.count(F.when(F.col("monthly_salary").isNull(), 1)).alias("monthly_salary"),
        F.count(F.when(F.col("health_score").isNull(), 1)).alias("health_score"),
        F.count(F.when(debt.isNull() | F.isnan(debt), 1)).alias("current_debt"),
        F.count(F.when(F.col("category").isNull(), 1)).alias("category"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    return counts.select(F.explode(F.array(
        F.struct(F.lit("monthly_salary").alias("column_name"), F.col("monthly_salary").alias("filled_rows"),
                 floor.cast("string").alias("fill_value")),
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("filled_rows"), F.lit(v).alias("fill_value"))
          for c, v in [("health_score", "100"), ("current_debt", "0.0"), ("category", "OTHERS")]],
    )).alias("r"), "total_rows").select("r.column_name", "r.filled_rows", "r.fill_value", "total_rows")


def as_of_loan_risk_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan with the risk snapshot in force at its date (no fan-out)."""
    return as_of_loan_detail(inputs.loans(spark, tables_dir), inputs.risk(spark, tables_dir))


def as_of_loan_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan features over the as-of join: each loan counted once."""
    return loan_features(as_of_loan_risk_join(spark, tables_dir))


def flagged_loan_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of loans to customers flagged risky at the loan date, per channel."""
    detail = as_of_loan_risk_join(spark, tables_dir).withColumn("month", month_start("date"))
    out = detail.groupBy("month", "evaluation_channel").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count(F.when(F.col("flag") == "True", 1)).alias("flagged"),
        F.count(F.when(F.col("flag").isNull(), 1)).alias("unknown"),
    )
    known = F.col("loans") - F.col("unknown")
    return out.withColumn("flagged_share", F.when(known != 0, F.col("flagged") / known))


def snapshot_fanout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: loans, risk snapshots and the rows the customer-only join makes."""
    loans = (inputs.loans(spark, tables_dir).where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.count(F.lit(1)).alias("loans")))
    snaps = (inputs.risk(spark, tables_dir).where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.count(F.lit(1)).alias("snapshots")))
    out = loans.join(snaps, "customer_id", "left").withColumn("snapshots", F.coalesce("snapshots", F.lit(0)))
    joined = F.when(F.col("snapshots") > 0, F.col("loans") * F.col("snapshots")).otherwise(F.col("loans"))
    return out.select("customer_id", "loans", F.col("snapshots").cast("bigint").alias("snapshots"),
                      joined.alias("joined_rows"), (joined - F.col("loans")).alias("extra_rows"))


# Health-score band edges: below 60, 60-99, 100-139 and 140 or more (100 is the risk threshold).
SCORE_BANDS = [(60, "<60"), (100, "60-99"), (140, "100-139")]
TOP_BAND = ">=140"


def score_band(score):
    """Band label of a health score (NULL stays NULL)."""
    out = F.when(score.isNull(), F.lit(None).cast("string"))
    for upper, label in SCORE_BANDS:
        out = out.when(score < upper, F.lit(label))
    return out.otherwise(F.lit(TOP_BAND))


def risk_band_loan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans per month and health-score band of the snapshot in force at the loan date.

    Built on the as-of join, so each loan counts once; loans with no snapshot
    at their date form the NULL band.
    """
    detail = as_of_loan_risk_join(spark, tables_dir)
    banded = detail.select(month_start("date").alias("month"), score_band(F.col("health_score")).alias("score_band"),
                           "loan_amount", "interest_rate", "flag")
    return banded.groupBy("month", "score_band").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("loan_amount").alias("total_amount"),
        F.avg("interest_rate").alias("avg_rate"),
        F.count(F.when(F.col("flag") == "True", 1)).alias("flagged"),
    )


def loan_term_mix_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each payment term among a channel's loans per month.

    Counts per (month, channel, term) and per (month, channel) are both
    partial aggregates; the second is a calendar-by-channel table, so joining
    it back costs a small shuffle, not a window over a channel's loans.
    """
    loans = inputs.loans(spark, tables_dir).withColumn("month", month_start("date"))
    mix = loans.groupBy("month", "evaluation_channel", "payment_period").agg(F.count(F.lit(1)).alias("loans"))
    totals = (mix.groupBy("month", "evaluation_channel").agg(F.sum("loans").alias("channel_loans"))
                 .withColumnsRenamed({"month": "t_month", "evaluation_channel": "t_channel"}))
    out = mix.join(totals, F.col("month").eqNullSafe(F.col("t_month"))
                   & F.col("evaluation_channel").eqNullSafe(F.col("t_channel")), "inner")
    return out.select("month", "evaluation_channel", "payment_period", "loans",
                      (F.col("loans") / F.col("channel_loans")).alias("term_share"))
