"""The small worked example: silver, gold detail and features on hand-made feeds."""

from __future__ import annotations

import datetime as dt

from loanlake.plans.bronze import type_driver_lines, type_loan_lines
from loanlake.operators.features import features_from_state
from loanlake.plans.gold import loan_feature_state, risk_sums
from loanlake.plans.silver import silver_drivers, silver_loans

from .conftest import rows

T0 = dt.datetime(2023, 3, 6)


def feeds(spark):
    drivers = spark.createDataFrame([
        ("2023-01-15", "CUS00000000001", "3000", "99", "500.0", "A", "d1.txt", T0),
        ("2023-02-15", "CUS00000000001", "4000", "101", "300.0", "A", "d1.txt", T0),
        ("2023-01-15", "CUS00000000002", None, None, None, None, "d1.txt", T0),
        ("2023-01-15", "CUS00000000004", "2000", "100", "50.0", "B", "d1.txt", T0),
    ], "date string, customerId string, monthly_salary string, health_score string, current_debt string, "
       "category string, input_file string, file_modified timestamp")
    loans = spark.createDataFrame([
        ("05/03/2023", "CUS00000000001", "12", "1000.0", "USD", "ONLINE", "5.0", "l1.csv", T0),
        ("05/03/2023", "CUS00000000002", "12", "600.0", "USD", "ONLINE", "4.0", "l1.csv", T0),
        ("05/03/2023", "CUS00000000002", "12", "200.0", "USD", "ONLINE", "8.0", "l1.csv", T0),
        ("05/03/2023", "CUS00000000003", "12", "700.0", "USD", "ONLINE", "3.0", "l1.csv", T0),
    ], "date string, customerId string, paymentPeriod string, loanAmount string, currencyType string, "
       "evaluationChannel string, interest_rate string, input_file string, file_modified timestamp")
    return drivers, loans


def test_worked_example_features(spark):
    drivers, loans = feeds(spark)
    risk = silver_drivers(type_driver_lines(drivers))
    assert [r.flag for r in risk.orderBy("customer_id", "date").collect()] == ["True", "False", "False", "False"]
    features = features_from_state(loan_feature_state(silver_loans(type_loan_lines(loans)), risk_sums(risk)))
    got = rows(features.select("category", "Total_loan_amount", "Avg_loan_amount", "Total_current_debt",
                               "Avg_interest_rate", "Max_interest_rate", "Min_interest_rate",
                               "Avg_health_score", "Avg_monthly_salary"))
    assert got == [
        (None, 700.0, 700.0, None, 3.0, 3.0, 3.0, None, None),
        ("A", 2000.0, 1000.0, 800.0, 5.0, 5.0, 5.0, 100.0, 3500.0),
        ("OTHERS", 800.0, 400.0, 0.0, 6.0, 8.0, 4.0, 100.0, 2000.0),
    ]
    keys = {tuple(r) for r in features.select("date", "payment_period", "currency_type", "evaluation_channel").collect()}
    assert keys == {(dt.date(2023, 3, 5), 12, "USD", "ONLINE")}
