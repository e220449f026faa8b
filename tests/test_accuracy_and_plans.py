"""Approximate queries against exact answers, the rerun report, and plan shape checks."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from loanlake.jobs import inputs, layers, reports


def test_distinct_borrowers_within_tolerance(spark, data_dir):
    tables = f"{data_dir}/odd"
    approx = reports.approx_distinct_borrowers(spark, tables)
    keys = ["date", "payment_period", "currency_type", "evaluation_channel"]
    exact = inputs.loans(spark, tables).groupBy(*keys).agg(F.count_distinct("customer_id").alias("exact"))
    cond = [approx[k].eqNullSafe(exact[k]) for k in keys]
    both = approx.join(exact, cond, "inner").select("borrowers", "exact").collect()
    assert len(both) == approx.count() == exact.count()
    for r in both:
        assert r.borrowers >= 0 and abs(r.borrowers - r.exact) <= 0.05 * r.exact


def test_quantiles_within_rank_tolerance(spark, data_dir):
    tables = f"{data_dir}/odd"
    got = {(r.currency_type, r.payment_period): r for r in reports.approx_loan_amount_quantiles(spark, tables).collect()}
    loans = inputs.loans(spark, tables).select("currency_type", "payment_period", "loan_amount").collect()
    groups: dict = {}
    for r in loans:
        groups.setdefault((r.currency_type, r.payment_period), [])
        if r.loan_amount is not None and not math.isnan(r.loan_amount):
            groups[(r.currency_type, r.payment_period)].append(r.loan_amount)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n, row = len(values), got[key]
        assert row.loans == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            value = getattr(row, name)
            if n == 0:
                assert value is None
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_rerun_report_all_unchanged(spark, data_dir):
    report = layers.medallion_rerun_no_new_files(spark, f"{data_dir}/sf0.001").collect()
    assert len(report) == 9
    for r in report:
        assert r.unchanged and r.rows_after_first == r.rows_after_second


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune_columns(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    for df in [layers.loan_features_query(spark, tables), reports.as_of_loan_risk_join(spark, tables),
               reports.top_borrowers(spark, tables), reports.first_loan_cohorts(spark, tables)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    volume = _plan(reports.monthly_loan_volume(spark, tables))
    read = volume.split("ReadSchema: ")[1].split("\n")[0]
    assert read == ("struct<date:string,loanAmount:string,currencyType:string,evaluationChannel:string,"
                    "interest_rate:string>")
