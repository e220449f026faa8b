"""Gold: loans joined to credit risk, and loan features.

The gold loan detail joins each loan to *every* credit-risk snapshot of its
customer, whatever the snapshot date: a customer with n snapshots counts each
loan n times.  That is the defined behaviour of this table; the as-of form
(``as_of_loan_detail``) joins each loan to the snapshot in force at its date
instead and never multiplies loans.

The join is an equi-join on customer_id with no forced broadcast: the
credit-risk side grows with customers, so Catalyst picks a broadcast only
when table statistics put it under the broadcast threshold, and a sort-merge
join otherwise.  Customers with more loans than one task should take are
split explicitly (``operators.skew.split_hot_join``): their loans are spread
over several salts and their few risk rows copied to each.

Loan features are measures of that detail, but need none of its rows: a
customer's snapshots are first added up per category, and each loan then meets
those few sums and counts as often as they had snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.asof import asof_join
from ..operators.features import FEATURE_STATE
from ..operators.skew import ROWS_PER_TASK, split_hot_join
from ..schemas import FEATURE_KEYS, LOAN_DETAIL, RISK_COLUMNS

LOAN_COLUMNS = ["date", "customer_id", "payment_period", "loan_amount", "currency_type", "evaluation_channel",
                "interest_rate"]
RISK_TYPES = {"monthly_salary": "int", "health_score": "int", "current_debt": "double", "category": "string", "flag": "string"}


def loan_detail(loans: DataFrame, risk: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Every loan with every risk row of its customer; no match gives NULL risk columns."""
    r = risk.select("customer_id", *RISK_COLUMNS)
    joined = split_hot_join(loans.select(*LOAN_COLUMNS), r, "customer_id", "left", rows_per_task)
    return joined.select(*LOAN_DETAIL)


def null_risk(loans: DataFrame) -> DataFrame:
    """Loans with empty risk columns (for loans that cannot match)."""
    return loans.select(*LOAN_COLUMNS, *[F.lit(None).cast(RISK_TYPES[c]).alias(c) for c in RISK_COLUMNS])


def as_of_loan_detail(loans: DataFrame, risk: DataFrame) -> DataFrame:
    """Every loan once, with the latest risk row dated on or before the loan date."""
    out = asof_join(loans.select(*LOAN_COLUMNS), risk.select("customer_id", "date", *RISK_COLUMNS),
                    key="customer_id", left_time="date", right_time="date",
                    right_columns=RISK_COLUMNS, right_time_alias="risk_date")
    return out.select(*LOAN_DETAIL, "risk_date")


def risk_sums(risk: DataFrame) -> DataFrame:
    """Each customer's credit-risk rows added up per category."""
    return risk.groupBy("customer_id", "category").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum("current_debt").alias("debt_sum"),
        F.sum(F.col("health_score").cast("double")).alias("score_sum"),
        F.count("health_score").alias("score_n"),
        F.sum(F.col("monthly_salary").cast("double")).alias("salary_sum"),
        F.count("monthly_salary").alias("salary_n"),
    )


def loan_feature_state(loans: DataFrame, sums: DataFrame) -> DataFrame:
    """Feature state of the gold detail of some loans, from ``risk_sums`` instead of single risk rows."""
    joined = split_hot_join(loans.select(*LOAN_COLUMNS), sums, "customer_id", "left")
    # A loan counts once per snapshot, and once if its customer has none.
    times = F.coalesce("snapshots", F.lit(1))

    def total(column: str):
        return F.sum(F.col(column) * times)

    def count(column: str):
        return F.coalesce(F.sum(F.when(F.col(column).isNotNull(), times)), F.lit(0))

    return joined.groupBy(*FEATURE_KEYS).agg(
        total("loan_amount").alias("loan_sum"), count("loan_amount").alias("loan_n"),
        F.sum("debt_sum").alias("debt_sum"),
        total("interest_rate").alias("rate_sum"), count("interest_rate").alias("rate_n"),
        F.max("interest_rate").alias("rate_max"), F.min("interest_rate").alias("rate_min"),
        F.sum("score_sum").alias("score_sum"), F.coalesce(F.sum("score_n"), F.lit(0)).alias("score_n"),
        F.sum("salary_sum").alias("salary_sum"), F.coalesce(F.sum("salary_n"), F.lit(0)).alias("salary_n"),
    ).select(*FEATURE_STATE)
