"""Estimated counts and quantiles stay within their stated error bounds of exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from featurewatch.plans import audit_jobs, jobs, report_jobs


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_distinct_estimates_within_fifteen_percent(spark, folder):
    exact = {r.variable: r for r in jobs.column_cardinality(spark, folder).collect()}
    approx = {r.variable: r for r in jobs.column_cardinality_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for name, e in exact.items():
        a = approx[name]
        for side in ("distinct_latest", "distinct_previous"):
            if e[side] <= 1:
                assert a[side] == e[side]
            else:
                assert abs(a[side] - e[side]) <= 0.15 * e[side], (name, side, a[side], e[side])
        assert a.distinct_max == max(a.distinct_latest, a.distinct_previous)


def test_estimated_categorical_columns_respect_the_bounds(spark, folder):
    exact = {r.variable: r.distinct_max for r in jobs.column_cardinality(spark, folder).collect()}
    chosen = {r.column_name for r in jobs.categorical_columns_approx(spark, folder).collect()}
    for name, n in exact.items():
        if 2 <= n <= 17:
            assert name in chosen, name
        if n <= 1 or n >= 23:
            assert name not in chosen, name


def test_estimated_customers_within_five_percent(spark, folder):
    exact = {
        r.version: (r.customers, r.rows) for r in audit_jobs.snapshot_row_counts(spark, folder).collect()
    }
    for r in audit_jobs.approx_distinct_customers(spark, folder).collect():
        customers, rows = exact[r.version]
        assert r.rows == rows
        if customers < 100:
            assert r.customers == customers
        else:
            assert abs(r.customers - customers) <= 0.05 * customers


def test_quantiles_within_one_percent_of_rank(spark, folder):
    table = jobs.feature_table(spark, folder)
    pair = table.pair(1, 2)
    got = report_jobs.score_distribution_drift(spark, folder).collect()
    assert {r.variable for r in got} == {"ind_spend_value", "ind_churn_scr", "ind_propensity_scr"}
    for r in got:
        for version, value in ((pair.latest_version, r.value_latest), (pair.previous_version, r.value_previous)):
            x = F.col(r.variable).cast("double")
            values = table.rows([version]).select(x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
            n = values.count()
            below = values.where(F.col("x") < value).count()
            at_most = values.where(F.col("x") <= value).count()
            lo, hi = r.quantile * n - 0.01 * n, r.quantile * n + 0.01 * n
            assert below <= hi and at_most >= lo, (r.variable, r.quantile, below, at_most, lo, hi)
