"""Repair of quarantined loan lines that are wrong only in form.

Only the writing of a value is changed, never the value: letter case, outer
spaces, an id's two-digit suffix, the order and separators of a date, a unit
after a number, commas between thousands.  A line is repaired if it then breaks
no rule; the rest stay in quarantine as they landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..schemas import LOAN_FEED
from ..sources.lake import Lake, stored
from .register import loan_values

TIME = r"( ([01][0-9]|2[0-3]):[0-5][0-9])?"
DAY_FIRST = rf"^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}){TIME}\z"
YEAR_FIRST = rf"^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}}){TIME}\z"
THOUSANDS = r"^[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\z"


def _upper(value: Column) -> Column:
    """a-z as capitals; other letters stay."""
    return F.translate(value, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _day(date: Column) -> Column:
    def parts(pattern: str, order: tuple[int, int, int]) -> Column:
        return F.concat_ws("/", *[F.lpad(F.regexp_extract(date, pattern, i), 4 if n == 2 else 2, "0") for n, i in enumerate(order)])

    return F.when(date.rlike(DAY_FIRST), parts(DAY_FIRST, (1, 2, 3))).when(date.rlike(YEAR_FIRST), parts(YEAR_FIRST, (3, 2, 1))).otherwise(date)


def repaired_values() -> dict[str, Column]:
    """The loan feed's columns in their proper form, where only the form was wrong."""
    text = {c: F.trim(F.col(c)) for c in LOAN_FEED}
    return text | {
        "date": _day(text["date"]),
        "customerId": F.regexp_replace(_upper(text["customerId"]), r"^(.*[0-9]{11})-[0-9]{2}\z", "$1"),
        "paymentPeriod": F.regexp_replace(text["paymentPeriod"], r" months\z", ""),
        "loanAmount": F.when(text["loanAmount"].rlike(THOUSANDS), F.replace(text["loanAmount"], F.lit(","), F.lit(""))).otherwise(text["loanAmount"]),
        "currencyType": _upper(text["currencyType"]),
        "evaluationChannel": _upper(text["evaluationChannel"]),
        "interest_rate": F.regexp_replace(text["interest_rate"], r"%\z", ""),
    }


def repair_loans(lake: Lake, quarantine: str = "loan_quarantine", silver: str = "transactions_sl") -> None:
    """Move the repairable lines of the quarantine table, as silver loans, into an append table.

    ``reasons`` keeps the codes that a line broke.  The lines' own content
    names their batch: a run that dies before the quarantine is rewritten and
    runs again replaces its batch, and one that finds nothing to repair adds
    nothing.
    """
    lines = lake.pinned(quarantine)
    tried = lines.select("*", F.struct(*[v.alias(c) for c, v in repaired_values().items()]).alias("proper"))
    # The rules look at the feed's own column names.
    judged = tried.select(F.struct(*lines.columns).alias("line"), "proper.*").withColumn("broken", rules.reasons(rules.loan_rules()))
    judged = stored(judged, "judged-loans")
    mended = judged.where(F.size("broken") == 0)
    found, key = mended.agg(F.count(F.lit(1)), F.sum(F.hash("line").cast("long"))).first()
    if not found:
        return
    typed = mended.select(F.struct("line.input_file", *LOAN_FEED).alias("proper"), "line.reasons").select(*loan_values("proper"), "reasons")
    lake.append_batch(silver, typed, f"repaired-{found}-{key & (1 << 64) - 1:016x}")
    lake.overwrite(quarantine, judged.where(F.size("broken") > 0).select("line.*"))
