"""Repayment of loans in equal monthly instalments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms (months) and yearly rates (percent) for which instalments are worked out.
LONGEST_TERM = 600
HIGHEST_RATE = 100


def is_finite(value: str) -> Column:
    """False for infinities and NaN (which Spark sorts above infinity), NULL for NULL."""
    return F.abs(value) < float("inf")


def repayable(loans: DataFrame) -> DataFrame:
    """Silver loans with a date and a usable term, amount and rate."""
    return loans.where(
        F.col("date").isNotNull()
        & F.col("payment_period").between(1, LONGEST_TERM)
        & (F.col("loan_amount") > 0) & is_finite("loan_amount")
        & F.col("interest_rate").between(0, HIGHEST_RATE))


def monthly_rate() -> Column:
    """Interest of one month as a share of the balance."""
    return F.col("interest_rate") / 1200


def share_owed(paid: Column) -> Column:
    """Share of the loan amount still owed after ``paid`` instalments."""
    term, growth = F.col("payment_period"), F.log1p(monthly_rate())
    return F.when(growth == 0, (term - paid) / term).otherwise(
        F.expm1((paid - term) * growth) / F.expm1(-term * growth))


def instalment() -> Column:
    """The equal monthly payment: the first month's principal and interest."""
    return F.col("loan_amount") * (1 - share_owed(F.lit(1)) + monthly_rate())
