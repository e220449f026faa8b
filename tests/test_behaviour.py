"""Borrowing behaviour, contacts and the loan register against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from loanlake.jobs import behaviour
from loanlake.plans.register import upsert_register

from .conftest import rows

REGISTER = ("loan_id long, date string, customerId string, paymentPeriod string, loanAmount string, currencyType string, "
            "evaluationChannel string, interest_rate string, input_file string, file_modified timestamp")


def test_forecast_follows_level_trend_and_season(spark, monkeypatch):
    rng = random.Random(2)
    counts = {("USD", 24000 + m): rng.randrange(1, 9) for m in range(30) if m not in (3, 4)} | {(None, 24027): 4, ("EUR", 24029): 1}
    loans = [(dt.date(m // 12, m % 12 + 1, rng.randrange(1, 28)), c) for (c, m), n in counts.items() for _ in range(n)] + [(None, "USD")]
    monkeypatch.setattr(behaviour.inputs, "loans", lambda *_: spark.createDataFrame(loans, "date date, currency_type string"))
    expected = {}
    for currency in ("USD", None, "EUR"):
        first = min(m for c, m in counts if c == currency)
        level, trend, seasons = float(counts[currency, first]), 0.0, [0.0] * 12
        for m in range(first + 1, 24030):
            x, before = counts.get((currency, m), 0), level
            level = 0.3 * (x - seasons[m % 12]) + 0.7 * (level + trend)
            trend = 0.1 * (level - before) + 0.9 * trend
            seasons[m % 12] = 0.2 * (x - level) + 0.8 * seasons[m % 12]
        for h in range(1, 7):
            m = 24029 + h
            expected[currency, dt.date(m // 12, m % 12 + 1, 1)] = pytest.approx(max(0.0, level + h * trend + seasons[m % 12]))
    assert {(r.currency_type, r.month): r.loans for r in behaviour.monthly_volume_forecast(spark, "").collect()} == expected


def test_gap_between_periods_is_read_from_daily_summaries(spark):
    rng = random.Random(4)
    day = dt.date(2023, 1, 1)
    loans = [(day + dt.timedelta(rng.randrange(900)), round(rng.gauss(8 + (c == "EUR"), 2), 1), c) for c in ("USD", "EUR") for _ in range(20_000)]
    loans = [(d, r + (d.year == 2024 and c == "EUR"), c) for d, r, c in loans] + [(day, 5.0, None), (day, float("nan"), None), (None, 5.0, None), (day, None, None)]
    summaries = behaviour.rate_summaries(spark.createDataFrame(loans, "date date, interest_rate double, currency_type string"))
    assert summaries.where("currency_type = 'USD'").count() == len({d for d, _, c in loans if c == "USD"})
    periods = [(dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in (2023, 2024)]
    got = {r.currency_type: r for r in behaviour.largest_rate_gap(summaries, *periods).collect()}
    assert tuple(got[None]) == (None, 1, 0, None)
    for currency in ("USD", "EUR"):
        a, b = (np.sort([r for d, r, c in loans if c == currency and d and start <= d <= end]) for start, end in periods)
        tried = np.union1d(a, b)
        exact = np.abs(np.searchsorted(a, tried, "right") / len(a) - np.searchsorted(b, tried, "right") / len(b)).max()
        assert (got[currency].loans_a, got[currency].loans_b) == (len(a), len(b))
        assert abs(got[currency].largest_gap - exact) < 0.01


def test_risk_spreads_until_it_settles(spark):
    # Customer 1 is risky; contact "c" is shared by all and split over several tasks.
    links = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), *[(i, "c") for i in range(1, 9)]]
    own = {i: float(i in (1, 7)) for i in range(1, 9)}
    got = behaviour.spread_risk(spark.createDataFrame(list(own.items()), "customer_id long, own_risk double"),
                                spark.createDataFrame(links, "customer_id long, contact string"), rows_per_task=3)
    held, holders = defaultdict(list), defaultdict(list)
    for customer, contact in links:
        held[customer].append(contact)
        holders[contact].append(customer)
    matrix = np.eye(8)
    for i in own:
        for contact in held[i]:
            for j in holders[contact]:
                matrix[i - 1, j - 1] -= 0.5 / len(held[i]) / len(holders[contact])
    exact = np.linalg.solve(matrix, np.array(list(own.values())) / 2)
    assert {r.customer_id: (r.contacts, r.spread_risk) for r in got.collect()} == {
        i: (len(held[i]), pytest.approx(exact[i - 1], abs=1e-6)) for i in own}


def slips(a: str, b: str) -> int:
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def test_texts_one_slip_apart_are_all_found(spark):
    texts = sorted({"".join(t) for n in range(1, 6) for t in itertools.product("ab", repeat=n)} | {"é@x.org", "e@x.org", "\U0001f600@x.org", "@x.org", "aab@x.org", "ab@x.org", "ba@x.org"})
    left, right = texts[::2], texts[1::3]
    got = behaviour.one_slip_apart(spark.createDataFrame([(t,) for t in left], "l string"), spark.createDataFrame([(t,) for t in right], "r string"))
    assert sorted(map(tuple, got.collect())) == sorted((a, b, slips(a, b)) for a in left for b in right if slips(a, b) <= 1)


def test_keys_of_texts_are_never_broadcast(spark, capsys):
    texts = spark.createDataFrame([("ab@x.org",)], "t string")  # so few that Spark would broadcast them
    behaviour.one_slip_apart(texts, texts).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_register_holds_each_loan_once_in_any_order(spark):
    def line(loan_id, amount, day, file="f", date="01/01/2024"):
        return loan_id, date, "CUS00000000001", "12", amount, "USD", "ONLINE", "5", file, dt.datetime(2024, 1, day)

    lines = [line(1, "10", 1), line(1, None, 3), line(1, "20", 2), line(2, "5", 2, "a"), line(2, "4", 2, "b"), line(2, "6", 2, "b"), line(3, "7", 1), line(3, "7", 1)]
    expected = [(1, None, "f"), (2, 6.0, "b"), (3, 7.0, "f")]
    for order in (lines, lines[::-1], lines[3:] + lines):
        table = None
        for part in (order[:3], order[3:], order[:2]):
            table = upsert_register(table, spark.createDataFrame(part, REGISTER))
        assert sorted(map(tuple, table.select("loan_id", "loan_amount", "InputFile").collect())) == expected
