"""Loan book jobs on a few made-up feed lines, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from loanlake.jobs import portfolio
from loanlake.operators.components import connected_components

from .conftest import rows

LOAN = ("date string, customerId string, paymentPeriod string, loanAmount string, currencyType string, "
        "evaluationChannel string, interest_rate string, input_file string, file_modified timestamp")
DRIVER = ("date string, customerId string, monthly_salary string, health_score string, current_debt string, "
          "category string, input_file string, file_modified timestamp")
CUSTOMER = ("customerId string, firstName string, lastName string, phone string, email string, gender string, "
            "address string, is_active string, input_file string, file_modified timestamp")
LANDED = dt.datetime(2024, 6, 1)


def number(customer):
    return f"CUS{customer:011d}"


def loan(day, customer, term="2", amount="100", rate="0", currency="USD"):
    return day, customer and number(customer), term, amount, currency, "ONLINE", rate, "loans.csv", LANDED


def write_loans(spark, folder, loans):
    spark.createDataFrame(loans, LOAN).write.parquet(f"{folder}/loan_feed.parquet")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "tables")


def test_equal_instalments_pay_the_loan_off(spark, folder):
    write_loans(spark, folder, [loan("31/01/2024", 1), loan("15/01/2024", 2, term="1", amount="1200", rate="12")])
    assert rows(portfolio.portfolio_repayment_forecast(spark, folder)) == [
        (dt.date(2024, 2, 1), "USD", 2, pytest.approx(1250), pytest.approx(12), pytest.approx(50)),
        (dt.date(2024, 3, 1), "USD", 1, pytest.approx(50), 0, pytest.approx(0)),
    ]


def test_loans_run_until_the_day_their_term_ends(spark, folder):
    write_loans(spark, folder, [loan("31/01/2024", 1, term="1"), loan("28/02/2024", 1, term="1"), loan("29/02/2024", 1, term="1")])
    salary = ("2024-02-28", number(1), "100", "120", "0", "RETIRED", "drivers.txt", LANDED)
    spark.createDataFrame([salary], DRIVER).write.parquet(f"{folder}/driver_feed.parquet")
    out = portfolio.loan_affordability(spark, folder).select("date", "running_loans", "running_instalments", "monthly_salary", "burden")
    assert rows(out) == [
        (dt.date(2024, 1, 31), 1, 100, None, None),
        (dt.date(2024, 2, 28), 2, 200, 100, 2),
        (dt.date(2024, 2, 29), 2, 200, 100, 2),
    ]


def test_history_looks_at_earlier_days_only(spark, folder):
    write_loans(spark, folder, [
        loan("01/01/2023", 1), loan("01/01/2024", 1), loan("01/01/2024", 1, currency="EUR"), loan("31/03/2024", 1),
        loan("01/01/2024", None), loan("no date", 1)])
    out = portfolio.loan_history_features(spark, folder).drop("loan_amount")
    assert rows(out) == [
        (None, 1, "USD", None, None, None, None, None),
        (dt.date(2023, 1, 1), 1, "USD", 0, 0, 0, None, None),
        (dt.date(2024, 1, 1), None, "USD", None, None, None, None, None),
        (dt.date(2024, 1, 1), 1, "EUR", 1, 0, 1, None, 365),
        (dt.date(2024, 1, 1), 1, "USD", 1, 0, 1, 100, 365),
        (dt.date(2024, 3, 31), 1, "USD", 3, 2, 2, 100, 90),
    ]


def test_change_is_null_after_a_month_without_loans(spark, folder):
    write_loans(spark, folder, [loan("01/01/2024", 1, rate="4"), loan("09/02/2024", 1, rate="5"), loan("10/02/2024", 1, rate="8"),
                                loan("11/02/2024", 1, rate="8"), loan("01/04/2024", 1, rate="9")])
    out = portfolio.portfolio_rate_drift(spark, folder).select("month", "loans", "mean_change", "median_change")
    assert rows(out) == [(dt.date(2024, 1, 1), 1, None, None), (dt.date(2024, 2, 1), 3, 3, 4), (dt.date(2024, 4, 1), 1, None, None)]


def test_customers_connect_over_chains_of_contacts(spark, folder):
    def customer(n, phone, email, address):
        return number(n), "Ada", "Example", phone, email, "F", address, "True", "extract.txt", LANDED

    spark.createDataFrame([
        customer(1, "1", "A@example.org ", " "), customer(2, "2 2", "a@example.org", None), customer(3, "22", "", "1 Road"),
        customer(4, None, "", "1 ROAD"), customer(5, "5", None, ""),
    ], CUSTOMER).write.parquet(f"{folder}/customer_feed.parquet")
    write_loans(spark, folder, [loan("01/01/2024", 2), loan("01/01/2024", 4), loan("02/01/2024", 4), loan("01/01/2024", 5), loan("01/01/2024", 9)])
    assert rows(portfolio.connected_borrower_exposure(spark, folder)) == [
        (1, "USD", 4, 2, 3, 300), (5, "USD", 1, 1, 1, 100), (9, "USD", 1, 1, 1, 100)]


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    random.Random(1).shuffle(edges)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 160)}


def scores(spark, folder):
    return {r.customer_id: r for r in portfolio.repeat_borrowing_forecast(spark, folder).collect()}


def test_later_loans_do_not_move_the_score(spark, tmp_path):
    draw = random.Random(3)
    day = dt.date(2024, 1, 1)
    known = [loan((day + dt.timedelta(draw.randrange(274))).strftime("%d/%m/%Y"), c) for c in range(1, 80) for _ in range(1 + c % 7)]
    write_loans(spark, f"{tmp_path}/a", known)
    write_loans(spark, f"{tmp_path}/b", [*known, loan("01/10/2024", 1), loan("29/12/2024", 2), loan("30/12/2024", 3), loan("01/10/2024", 99)])
    before, after = scores(spark, f"{tmp_path}/a"), scores(spark, f"{tmp_path}/b")
    assert before.keys() == after.keys() and 99 not in after
    assert all(0 <= r.score <= 1 and abs(r.score - after[c].score) < 1e-3 for c, r in before.items())
    assert not any(r.borrowed for r in before.values())
    assert {c for c, r in after.items() if r.borrowed} == {1, 2}


def test_score_without_any_history_to_learn_from(spark, folder):
    write_loans(spark, folder, [loan("30/09/2024", 1)])
    assert [(r.score, r.borrowed) for r in scores(spark, folder).values()] == [(0.5, False)]
