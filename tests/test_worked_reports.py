"""Reports on a few made-up feed lines, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from loanlake.jobs import  reports

from .conftest import rows

MARCH, APRIL, MAY = (dt.datetime(2024, month, 1, 6) for month in (3, 4, 5))
LINEAGE = ", input_file string, file_modified timestamp"
CUSTOMER = "customerId string, firstName string, lastName string, phone string, email string, gender string, address string, is_active string"
LOAN = ("date string, customerId string, paymentPeriod string, loanAmount string, currencyType string, "
        "evaluationChannel string, interest_rate string")


def customer(number, phone, active="True"):
    return f"CUS{number:011d}", "Ada", "Example", phone, f"c{number}@example.org", "F", "1 Example Road", active


def loan(day, number, amount, currency="USD"):
    return day, f"CUS{number:011d}", "12", amount, currency, "ONLINE", "5.0"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feeds"))
    extracts = [
        # Customer 1 changes phone in April, customer 2 is gone in May, customer 3 comes in April.
        (*customer(1, "100"), "march.csv", MARCH), (*customer(2, "200"), "march.csv", MARCH),
        (*customer(1, "101"), "april.csv", APRIL), (*customer(2, "200"), "april.csv", APRIL), (*customer(3, "300"), "april.csv", APRIL),
        (*customer(1, "101"), "may.csv", MAY), (*customer(3, "300", "False"), "may.csv", MAY),
    ]
    source = [(*customer(1, "101")[:-1], True), (*customer(3, "333")[:-1], False), (*customer(4, "400")[:-1], True)]
    first = [loan("01/03/2024", 1, "100.0"), loan("02/03/2024", 9, "50.0"), loan("02/03/2024", 9, "50.0")]
    loans = [(*line, "a.csv", MARCH) for line in first]
    loans += [(*line, "b.csv", MARCH + dt.timedelta(minutes=2)) for line in reversed(first)]  # the same lines again
    loans += [(*loan("01/04/2024", 2, "70.0", "EUR"), "c.csv", APRIL), (*loan("01/04/2024", 1, "30.0"), "c.csv", APRIL)]
    spark.createDataFrame(extracts, CUSTOMER + LINEAGE).write.parquet(f"{folder}/customer_feed.parquet")
    spark.createDataFrame(source, CUSTOMER.replace("is_active string", "is_active boolean")).write.parquet(f"{folder}/customer_source.parquet")
    spark.createDataFrame(loans, LOAN + LINEAGE).write.parquet(f"{folder}/loan_feed.parquet")
    return folder


def test_borrowers_are_ranked_within_their_currency(spark, tables):
    top = reports.top_borrowers(spark, tables)
    assert rows(top.select("currency_type", "customer_id", "total_amount", "loans", "rank")) == [
        ("EUR", 2, 70.0, 1, 1),
        ("USD", 1, 230.0, 3, 1),
        ("USD", 9, 200.0, 4, 2),
    ]
