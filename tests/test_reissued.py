"""Customers under a new id are recognised by their other values. All people are made up."""

from __future__ import annotations

import random

from featurewatch.operators import reissued
from featurewatch.plans.analysis_jobs import reissued_customers
from tests.builders import feature_table, mondays

SCHEMA = "customer_id bigint, household_id bigint, hh_region string, hh_postcode string, ind_age int, ind_gender string, ind_tier string, ind_since date, ind_spend_value double"


def people(rng, count, changed=0.1):
    """Rows of both versions; some values of each customer change in between."""
    import datetime as dt

    def value(column):
        return [
            lambda: rng.choice("NSEW"), lambda: f"P{rng.randrange(count // 3 + 1)}", lambda: rng.randrange(18, 90), lambda: rng.choice(["f", "M ", "m", None]),
            lambda: rng.choice(["gold", "silver", None]), lambda: dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(900)), lambda: rng.randrange(10**5) / 100,
        ][column]()

    for k in range(count):
        first = [value(c) for c in range(7)]
        yield k, first, [value(c) if rng.random() < changed else v for c, v in enumerate(first)]


def test_planted_customers_are_matched_rightly(spark, tmp_path):
    rng = random.Random(2)
    previous, latest = [], []
    for k, before, after in people(rng, 3000):
        if k % 50 != 1:
            previous += [(k + 1, 7, *before)] * (1 + (k % 97 == 0))
        if k % 50 != 2:
            latest.append((-(k + 1) if k % 10 == 0 else k + 1, 8, *after))
    previous += [(None, 7, *previous[0][2:])]
    table = feature_table(spark, SCHEMA, {1: previous, 2: latest}, mondays(1, 2))
    found = reissued_customers(table, str(tmp_path / "transitions")).collect()
    moved = sum(k % 10 == 0 for k in range(3000))
    right = [r for r in found if r.latest_customer_id == -r.previous_customer_id]
    assert len(right) >= 0.95 * moved and len(right) >= 0.97 * len(found)
    assert abs(sum(r.probability for r in found) / len(found) - len(right) / len(found)) < 0.05
    assert len({r.previous_customer_id for r in found}) == len({r.latest_customer_id for r in found}) == len(found)
    # Matched customers are no longer among those who left.
    stored = spark.read.parquet(str(tmp_path / "transitions")).where("variable = 'hh_region' and latest_value is null")
    here = {row[0] for row in latest} | {r.previous_customer_id for r in found}
    assert stored.selectExpr("sum(count)").first()[0] == sum(row[0] not in here for row in previous)


def test_equal_strangers_and_large_blocks_are_not_matched(spark, monkeypatch):
    monkeypatch.setattr(reissued, "BLOCK_PAIRS", 4)
    same = (1, "N", "P1", 30, "f", "gold", None, 5.0)
    stay = [(k, 1, "SW"[k % 2], f"P{k}", k % 70, "m", "gold", None, float(k)) for k in range(100, 300)]
    table = feature_table(spark, SCHEMA, {1: stay + [(k, *same) for k in (1, 2, 3)], 2: stay + [(k, *same) for k in (11, 12, 13)]}, mondays(1, 2))
    assert reissued_customers(table).count() == 0
    unchanged = feature_table(spark, SCHEMA, {1: stay, 2: stay}, mondays(1, 2))
    assert reissued_customers(unchanged).count() == 0
