"""Validation rules for landed lines.

Each rule is a boolean Column that is true when the line breaks it; a NULL
field breaks its rule unless the rule says missing values are allowed.
``reasons`` folds a list of (code, broken) pairs into an array of the broken
codes, in rule order, without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import (
    CUSTOMER_ID_PATTERN,
    INT_PATTERN,
    PLAIN_DECIMAL_PATTERN,
    col,
    dmy_date,
    strict_iso_day,
)

# Currencies and evaluation channels a clean loan line may carry.
CURRENCIES = ["USD", "EUR", "GBP"]
CHANNELS = ["ONLINE", "BRANCH", "AGENT", "MOBILE"]
# Accepted landed spellings of the customer active flag.
ACTIVE_VALUES = ["True", "False", "true", "false", "1", "0"]


def broken(ok: Column) -> Column:
    """True unless ``ok`` is true; a NULL check counts as broken."""
    return ~F.coalesce(ok, F.lit(False))


def reasons(rules: list[tuple[str, Column]]) -> Column:
    """Array of the codes whose rule is broken, in the order given."""
    return F.array_compact(F.array(*[F.when(b, F.lit(code)) for code, b in rules]))


def bad_customer_id(c: str | Column) -> Column:
    return broken(F.trim(col(c)).rlike(CUSTOMER_ID_PATTERN))


def loan_rules() -> list[tuple[str, Column]]:
    plain_amount = F.col("loanAmount").rlike(PLAIN_DECIMAL_PATTERN)
    plain_rate = F.col("interest_rate").rlike(PLAIN_DECIMAL_PATTERN)
    rate = F.col("interest_rate").try_cast("double")
    return [
        ("bad_id", bad_customer_id("customerId")),
        ("bad_date", dmy_date("date").isNull()),
        ("bad_term", broken(F.col("paymentPeriod").rlike(r"^[0-9]*[1-9][0-9]*\z"))),
        ("bad_amount", broken(plain_amount & (F.col("loanAmount").try_cast("double") > 0))),
        ("bad_currency", broken(F.col("currencyType").isin(CURRENCIES))),
        ("bad_channel", broken(F.col("evaluationChannel").isin(CHANNELS))),
        ("bad_rate", broken(plain_rate & (rate >= 0) & (rate <= 100))),
    ]


def driver_rules() -> list[tuple[str, Column]]:
    def present_but_not(c: str, pattern: str) -> Column:
        return F.col(c).isNotNull() & ~F.col(c).rlike(pattern)

    return [
        ("bad_id", bad_customer_id("customerId")),
        ("bad_date", strict_iso_day("date").isNull()),
        ("bad_salary", present_but_not("monthly_salary", INT_PATTERN)),
        ("bad_score", present_but_not("health_score", r"^[0-9]+\z")),
        ("bad_debt", present_but_not("current_debt", PLAIN_DECIMAL_PATTERN)),
    ]


def customer_rules() -> list[tuple[str, Column]]:
    email = F.col("email")
    return [
        ("bad_id", bad_customer_id("customerId")),
        ("bad_email", email.isNotNull() & ~email.rlike(r"^[^@]+@[^@]*\.[^@]*\z")),
        ("bad_status", broken(F.col("is_active").isin(ACTIVE_VALUES))),
    ]
