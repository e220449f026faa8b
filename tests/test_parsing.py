"""Typed parsing and validation rules on small inputs, including malformed text."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from loanlake.functions import parsing, rules


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def apply(spark, fn, values):
    df = one_column(spark, values)
    return [r[0] for r in df.select(fn("v")).collect()]


def test_short_and_full_customer_ids(spark):
    ids = ["CUS00000000007", "CUS 12 ", "CUS-5", "CUS", "CUSx1", "CUS1e3", "CUS12.9", "CUS" + "9" * 20,
           " CUS00000000007", "CUS00000000007-03", "cus00000000042", None]
    short = apply(spark, parsing.short_customer_id, ids)
    full = apply(spark, parsing.full_customer_id, ids)
    assert short == [7, 12, -5, None, None, None, None, 99999999999, None, 7, 42, None]
    assert full == [7, 12, -5, None, None, None, None, None, None, None, 42, None]


def test_int_text_is_strict(spark):
    assert apply(spark, parsing.int_text, ["12", "+5", "-7", " 12", "12.0", "36 months", "2147483648", "", None]) == \
        [12, 5, -7, None, None, None, None, None, None]


def test_double_text_accepts_literals_only(spark):
    got = apply(spark, parsing.double_text,
                ["12.5", "1e3", ".5", "-2.", "NaN", "Infinity", "-Infinity", "1,000.00", "9.95%", " 1.0", "1.5d", None])
    assert got[:4] == [12.5, 1000.0, 0.5, -2.0]
    assert math.isnan(got[4]) and got[5] == math.inf and got[6] == -math.inf
    assert got[7:] == [None, None, None, None, None]


def test_strict_loan_dates(spark):
    got = apply(spark, parsing.dmy_date, ["04/03/2020", "4/3/2020", "31/02/2020", "2020-03-04", "04/03/2020 10:00", None])
    assert got == [dt.date(2020, 3, 4), None, None, None, None, None]


def test_iso_driver_dates(spark):
    got = apply(spark, parsing.iso_date, ["2020-3-4", "2020", "2020-03-04T10:00", "04/03/2020", "2020-02-30", None])
    assert got == [dt.date(2020, 3, 4), dt.date(2020, 1, 1), dt.date(2020, 3, 4), None, None, None]


def test_loan_rules_list_every_broken_rule_in_order(spark):
    # Made-up loan lines for the test, each breaking different rules.
    lines = spark.createDataFrame([
        ("05/03/2024", "CUS00000000001", "12", "1000.00", "USD", "ONLINE", "5.25"),
        ("5/3/2024", "cus00000000001 ", "36 months", "1,000.00", "usd", "Online", "9.95%"),
        (None, None, None, None, None, None, None),
        ("31/02/2024", "CUS-PENDING", "0", "-5.00", "CHF", "AGENT", "100.5"),
    ], "date string, customerId string, paymentPeriod string, loanAmount string, currencyType string, "
       "evaluationChannel string, interest_rate string")
    got = [r[0] for r in lines.select(rules.reasons(rules.loan_rules())).collect()]
    everything = ["bad_id", "bad_date", "bad_term", "bad_amount", "bad_currency", "bad_channel", "bad_rate"]
    assert got[0] == []
    assert got[1] == ["bad_date", "bad_term", "bad_amount", "bad_currency", "bad_channel", "bad_rate"]
    assert got[2] == everything
    assert got[3] == ["bad_id", "bad_date", "bad_term", "bad_amount", "bad_currency", "bad_rate"]


def test_driver_rules_allow_missing_values(spark):
    lines = spark.createDataFrame([
        ("2024-03-15", "CUS00000000001", None, None, None, None),
        ("2024-3-15", "CUS00000000001", " 4500", "9x", "NaN", "SALARIED"),
        (None, None, "4500", "100", "12.50", "x"),
    ], "date string, customerId string, monthly_salary string, health_score string, current_debt string, "
       "category string")
    got = [r[0] for r in lines.select(rules.reasons(rules.driver_rules())).collect()]
    assert got == [[], ["bad_date", "bad_salary", "bad_score", "bad_debt"], ["bad_id", "bad_date"]]


def test_customer_rules(spark):
    # Made-up contact data for the test.
    lines = spark.createDataFrame([
        ("CUS00000000001", "a@b.com", "True"),
        ("CUS00000000001", "a@@b.com", "yes"),
        ("CUS1", None, None),
        (" CUS00000000002 ", "ab.com", "0"),
    ], "customerId string, email string, is_active string")
    got = [r[0] for r in lines.select(rules.reasons(rules.customer_rules())).collect()]
    assert got == [[], ["bad_email", "bad_status"], ["bad_id", "bad_status"], ["bad_email"]]


def test_boolean_as_landed_text(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    assert [r[0] for r in df.select(parsing.text_or_bool(F.col("b"))).collect()] == ["True", "False", None]
