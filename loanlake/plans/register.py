"""Loans that carry an id: one silver row per loan, its newest landed line replacing older ones.

Files send a loan again, unchanged or corrected.  The line from the newest file
counts as a whole, so its gaps stay gaps.  Every row keeps the landed line it
was read from: a file that arrives late is compared with what is stored, so
any order of loads gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import dmy_date, double_text, int_text, short_customer_id
from ..operators.latest import latest_per_key
from ..schemas import FILE_MODIFIED, INPUT_FILE, LOAN_FEED, SILVER_LOAN

REGISTERED_LOAN = ["loan_id", *SILVER_LOAN]
# The landed line a row comes from; lines are ordered by it, field by field.
LANDED = "landed"


def landed_line() -> Column:
    """Version order of a loan's lines: file time, file path, then the values as text, NULL lowest."""
    return F.struct(FILE_MODIFIED, INPUT_FILE, *LOAN_FEED)


def loan_values(line: str) -> list[Column]:
    """Silver loan columns read from a struct column that holds a landed line."""
    def field(name: str) -> Column:
        return F.col(f"{line}.{name}")

    return [
        dmy_date(field("date")).alias("date"),
        short_customer_id(field("customerId")).alias("customer_id"),
        int_text(field("paymentPeriod")).alias("payment_period"),
        double_text(field("loanAmount")).alias("loan_amount"),
        field("currencyType").alias("currency_type"),
        field("evaluationChannel").alias("evaluation_channel"),
        double_text(field("interest_rate")).alias("interest_rate"),
        field(INPUT_FILE).alias("InputFile"),
    ]


def upsert_register(target: DataFrame | None, lines: DataFrame) -> DataFrame:
    """The next register table after loading some lines; loading them again changes nothing."""
    rows = lines.select("loan_id", landed_line().alias(LANDED)).select("loan_id", *loan_values(LANDED), LANDED)
    return latest_per_key(rows if target is None else target.unionByName(rows), ["loan_id"], [LANDED])
