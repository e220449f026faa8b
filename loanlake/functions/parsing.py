"""Typed parsing of landed text fields.

Every feed lands as text.  These expressions turn that text into typed values
the way the loads need them: strict patterns first, then a ``try_cast`` so that
a bad value becomes NULL instead of failing the job (Spark runs with ANSI mode
on, where a plain ``cast`` raises).  The regular-expression guard matters
because Spark's own casts are lenient: they trim blanks, accept ``1.5d`` for a
double and ``2024-3-5T1`` for a date.  All of these stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and decimal digits.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal or exponent literal, with an optional sign.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The special double literals accepted as numbers.
SPECIAL_DOUBLE_PATTERN = r"^[+-]?(NaN|Infinity)\z"
# Digits, optionally a point and more digits, nothing else.
PLAIN_DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
# Loan dates: two-digit day / two-digit month / four-digit year.
DMY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
# Credit-risk dates: four-digit year, optional -month and -day of one or two
# digits, optional trailing time after a blank or a 'T'.
ISO_DATE_PATTERN = r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?\z"
# Strict ISO day: yyyy-MM-dd with two-digit month and day.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Well-formed customer id: 'CUS' in any case, then exactly eleven digits.
CUSTOMER_ID_PATTERN = r"^[Cc][Uu][Ss][0-9]{11}\z"
# Number of id characters the loan and credit-risk feeds keep after the prefix.
SHORT_ID_LENGTH = 11


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text(c: str | Column) -> Column:
    """32-bit integer from an optional sign and digits; NULL otherwise or out of range."""
    c = col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def bigint_text(c: str | Column) -> Column:
    """64-bit integer from an optional sign and digits; NULL otherwise or out of range."""
    c = col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))


def is_double_text(c: str | Column) -> Column:
    c = col(c)
    return c.rlike(DECIMAL_PATTERN) | c.rlike(SPECIAL_DOUBLE_PATTERN)


def double_text(c: str | Column) -> Column:
    """Double from a decimal or exponent literal, NaN or Infinity; no trimming."""
    c = col(c)
    return F.when(is_double_text(c), c.try_cast("double"))


def customer_number(c: str | Column, max_len: int | None = None) -> Column:
    """Numeric customer id: the text after its first three characters.

    ``max_len`` keeps at most that many characters (the loan and credit-risk
    feeds keep 11, customers keep the whole rest).  Surrounding blanks are
    ignored; the value is NULL unless it is an optional sign and digits that fit
    in 64 bits.
    """
    c = col(c)
    rest = F.substring(c, 4, max_len) if max_len else F.substr(c, F.lit(4))
    return bigint_text(F.trim(rest))


def short_customer_id(c: str | Column) -> Column:
    """Customer id as the loan and credit-risk feeds read it (11 characters)."""
    return customer_number(c, SHORT_ID_LENGTH)


def full_customer_id(c: str | Column) -> Column:
    """Customer id as the customer feed reads it (every character after the prefix)."""
    return customer_number(c)


def dmy_date(c: str | Column) -> Column:
    """Strict dd/MM/yyyy date forming a real calendar day, else NULL."""
    c = col(c)
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, "dd/MM/yyyy"))


def iso_date(c: str | Column) -> Column:
    """ISO date text (yyyy[-m[m][-d[d]]] with an optional time), else NULL."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def strict_iso_day(c: str | Column) -> Column:
    """yyyy-MM-dd forming a real calendar day, else NULL."""
    c = col(c)
    return F.when(c.rlike(ISO_DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col(d), "month")


def day_of(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(col(ts))


def text_or_bool(c: str | Column) -> Column:
    """Boolean as the landed text 'True' / 'False'; NULL stays NULL."""
    c = col(c)
    return F.when(c, F.lit("True")).when(~c, F.lit("False"))
