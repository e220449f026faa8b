"""Loan features: measures of the gold loan detail by five dimensions.

Features are kept as a mergeable state: per measure a sum and a non-NULL
count (and min/max for the rate), from which averages are derived on read.
Folding the state of a batch of new, disjoint loans into a stored state gives
exactly the state of all loans together, so the feature table can be kept
current without recomputing history.  Grouping treats NULL as a key of its
own, and a measure with no non-NULL input stays NULL, as SQL aggregates do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import FEATURE_KEYS, FEATURES

STATE_MEASURES = [
    "loan_sum", "loan_n", "debt_sum", "rate_sum", "rate_n", "rate_max", "rate_min",
    "score_sum", "score_n", "salary_sum", "salary_n",
]
FEATURE_STATE = FEATURE_KEYS + STATE_MEASURES


def feature_state(detail: DataFrame) -> DataFrame:
    """Partial feature state of some gold detail rows."""
    return detail.groupBy(*FEATURE_KEYS).agg(
        F.sum("loan_amount").alias("loan_sum"),
        F.count("loan_amount").alias("loan_n"),
        F.sum("current_debt").alias("debt_sum"),
        F.sum("interest_rate").alias("rate_sum"),
        F.count("interest_rate").alias("rate_n"),
        F.max("interest_rate").alias("rate_max"),
        F.min("interest_rate").alias("rate_min"),
        F.sum(F.col("health_score").cast("double")).alias("score_sum"),
        F.count("health_score").alias("score_n"),
        F.sum(F.col("monthly_salary").cast("double")).alias("salary_sum"),
        F.count("monthly_salary").alias("salary_n"),
    )


def fold_feature_state(state: DataFrame, batch_state: DataFrame) -> DataFrame:
    """Combine two states: sums and counts add, minima and maxima combine."""
    return state.unionByName(batch_state).groupBy(*FEATURE_KEYS).agg(
        F.sum("loan_sum").alias("loan_sum"),
        F.sum("loan_n").alias("loan_n"),
        F.sum("debt_sum").alias("debt_sum"),
        F.sum("rate_sum").alias("rate_sum"),
        F.sum("rate_n").alias("rate_n"),
        F.max("rate_max").alias("rate_max"),
        F.min("rate_min").alias("rate_min"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_n").alias("score_n"),
        F.sum("salary_sum").alias("salary_sum"),
        F.sum("salary_n").alias("salary_n"),
    )


def _avg(total: str, n: str):
    return F.when(F.col(n) > 0, F.col(total) / F.col(n))


def features_from_state(state: DataFrame) -> DataFrame:
    """The feature table columns, derived from a state."""
    return state.select(
        *FEATURE_KEYS,
        F.col("loan_sum").alias("Total_loan_amount"),
        _avg("loan_sum", "loan_n").alias("Avg_loan_amount"),
        F.col("debt_sum").alias("Total_current_debt"),
        _avg("rate_sum", "rate_n").alias("Avg_interest_rate"),
        F.col("rate_max").alias("Max_interest_rate"),
        F.col("rate_min").alias("Min_interest_rate"),
        _avg("score_sum", "score_n").alias("Avg_health_score"),
        _avg("salary_sum", "salary_n").alias("Avg_monthly_salary"),
    )


def loan_features(detail: DataFrame) -> DataFrame:
    """Features of gold detail rows in one aggregation (no state kept)."""
    return detail.groupBy(*FEATURE_KEYS).agg(
        F.sum("loan_amount").alias("Total_loan_amount"),
        F.avg("loan_amount").alias("Avg_loan_amount"),
        F.sum("current_debt").alias("Total_current_debt"),
        F.avg("interest_rate").alias("Avg_interest_rate"),
        F.max("interest_rate").alias("Max_interest_rate"),
        F.min("interest_rate").alias("Min_interest_rate"),
        F.avg("health_score").alias("Avg_health_score"),
        F.avg("monthly_salary").alias("Avg_monthly_salary"),
    ).select(*FEATURES)
