"""Drift semantics on hand-sized pairs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from featurewatch.operators import drift
from featurewatch.plans import monitor
from tests.builders import feature_table, mondays

PAIR_SCHEMA = "customer_id bigint, hh_tier string, ind_band int, hh_region string"
PREVIOUS = [
    (1, "gold", 1, "north"), (2, "gold", 1, "north"), (3, "silver", 2, "north"),
    (4, "silver", None, "north"), (5, None, 2, "north"), (6, "bronze", 1, "north"),
]
LATEST = [
    (1, "gold", 1, "south"), (2, "silver", 1, "south"), (3, "silver", 2, "south"),
    (4, None, None, "south"), (5, "gold", 2, "south"), (7, "gold", None, "south"), (8, "platinum", 1, "south"),
]


@pytest.fixture(scope="module")
def pair_table(spark):
    return feature_table(spark, PAIR_SCHEMA, {1: PREVIOUS, 2: LATEST}, mondays(1, 2))


def rows_by_key(df):
    return {(r["variable"], r["category"]): r for r in df.collect()}


def test_hand_sized_pair(pair_table):
    pair = pair_table.pair(1, 2)
    got = rows_by_key(monitor.drift_report(pair_table, pair))
    expected = {
        ("hh_region", "north"): (0, 6, 0.0, 100.0, -100.0, True),
        ("hh_region", "south"): (7, 0, 100.0, 0.0, 100.0, True),
        ("hh_tier", "(null)"): (1, 1, 14.2857, 16.6667, -2.381, False),
        ("hh_tier", "bronze"): (0, 1, 0.0, 16.6667, -16.6667, True),
        ("hh_tier", "gold"): (3, 2, 42.8571, 33.3333, 9.5238, True),
        ("hh_tier", "platinum"): (1, 0, 14.2857, 0.0, 14.2857, True),
        ("hh_tier", "silver"): (2, 2, 28.5714, 33.3333, -4.7619, False),
        ("ind_band", "(null)"): (2, 1, 28.5714, 16.6667, 11.9047, True),
        ("ind_band", "1"): (3, 3, 42.8571, 50.0, -7.1429, True),
        ("ind_band", "2"): (2, 2, 28.5714, 33.3333, -4.7619, False),
    }
    assert set(got) == set(expected)
    for key, (fl, fp, pl, pp, pd, flagged) in expected.items():
        r = got[key]
        assert (r.freq_latest, r.freq_previous, r.pct_latest, r.pct_previous, r.pct_diff) == (fl, fp, pl, pp, pd)
        assert r.freq_diff == fl - fp
        assert (r.drift_flag == "Significant Change") == flagged
        assert (r.latest_version, r.previous_version) == (2, 1)
        assert r.latest_week == dt.date(2024, 1, 8) and r.previous_week == dt.date(2024, 1, 1)
    assert len({r.run_timestamp for r in got.values()}) == 1


def test_threshold_is_strict(spark):
    prev = [(i, "a" if i < 10 else "b") for i in range(20)]
    latest = [(i, "a" if i < 11 else "b") for i in range(20)]
    table = feature_table(spark, "customer_id bigint, ind_x string", {1: prev, 2: latest}, mondays(1, 2))
    got = rows_by_key(monitor.drift_report(table, table.pair(1, 2)))
    assert got[("ind_x", "a")].pct_diff == 5.0
    assert got[("ind_x", "a")].drift_flag == "No Significant Change"


def test_null_and_sentinel_merge(spark):
    side = [(1, None), (2, "(null)"), (3, "a")]
    table = feature_table(spark, "customer_id bigint, ind_x string", {1: side, 2: side}, mondays(1, 2))
    got = rows_by_key(monitor.drift_report(table, table.pair(1, 2)))
    assert got[("ind_x", "(null)")].freq_latest == 2
    assert set(got) == {("ind_x", "(null)"), ("ind_x", "a")}


def test_empty_side_gives_null_shares(spark):
    table = feature_table(spark, "customer_id bigint, ind_x string", {2: [(1, "a")]}, mondays(1, 2))
    spec = drift.DriftSpec(table.pair(1, 2), ("ind_x",), 1, 0)
    (r,) = drift.drift_for_pairs(table.snapshots, [spec], 5.0, drift.run_time_now()).collect()
    assert r.pct_previous is None and r.pct_diff is None
    assert r.drift_flag == "No Significant Change"


def test_text_forms_and_awkward_names(spark):
    schema = "customer_id bigint, `ind_a.b` string, ind_flag boolean, ind_day date, ind_tags array<string>"
    rows = [(1, "x", True, dt.date(2024, 1, 2), ["p", "q"]), (2, "y", False, None, [])]
    table = feature_table(spark, schema, {1: rows, 2: rows}, mondays(1, 2))
    got = rows_by_key(monitor.drift_report(table, table.pair(1, 2)))
    assert {k for k in got} == {
        ("ind_a.b", "x"), ("ind_a.b", "y"), ("ind_flag", "true"), ("ind_flag", "false"),
        ("ind_day", "2024-01-02"), ("ind_day", "(null)"), ("ind_tags", "[p, q]"), ("ind_tags", "[]"),
    }


def test_columns_missing_on_one_side_are_skipped(spark):
    schema = "customer_id bigint, hh_a string, hh_b string"
    rows = [(1, "x", None), (2, "y", None)]
    table = feature_table(
        spark, schema, {1: rows, 2: rows}, mondays(1, 2),
        schemas={1: ["customer_id", "hh_a"], 2: ["customer_id", "hh_a", "hh_b"]},
    )
    got = monitor.drift_report(table, table.pair(1, 2))
    assert {r.variable for r in got.collect()} == {"hh_a"}


def test_nothing_to_report_raises(spark):
    table = feature_table(spark, "customer_id bigint, other string", {1: [(1, "a")], 2: [(1, "a")]}, mondays(1, 2))
    with pytest.raises(RuntimeError):
        monitor.drift_report(table, table.pair(1, 2))


def test_counts_sum_to_rows_and_swap_negates(pair_table):
    pair = pair_table.pair(1, 2)
    report = monitor.drift_report(pair_table, pair)
    sums = report.groupBy("variable").agg(F.sum("freq_latest").alias("l"), F.sum("freq_previous").alias("p")).collect()
    assert all(r.l == 7 and r.p == 6 for r in sums)
    swapped = monitor.drift_report(pair_table, pair_table.pair(2, 1))
    a = {(r.variable, r.category): (r.freq_diff, r.pct_diff) for r in report.collect()}
    b = {(r.variable, r.category): (r.freq_diff, r.pct_diff) for r in swapped.collect()}
    assert a.keys() == b.keys()
    assert all(a[k][0] == -b[k][0] and a[k][1] == -b[k][1] for k in a)


def test_requested_columns_need_not_match_the_naming_rules(spark, data_dir):
    from featurewatch.plans import monitor
    from featurewatch.sources import load_tables

    table = load_tables(spark, f"{data_dir}/sf0.001").feature_table()
    rows = monitor.drift_report(table, table.pair(1, 2), variables=["hh_segment", "ind_propensity_scr", "absent"])
    assert {r.variable for r in rows.select("variable").distinct().collect()} == {"hh_segment", "ind_propensity_scr"}


def test_shares_halfway_between_two_results_round_up(spark):
    from featurewatch.functions.text import share

    rows = spark.createDataFrame([(23, 160, 2), (1, 1280, 4), (3, 1280, 4), (5, 0, 2)], "n bigint, total bigint, digits int")
    found = [rows.where(F.col("digits") == digits).select(share(F.col("n"), F.col("total"), digits)).collect() for digits in (2, 4)]
    assert [[r[0] for r in part] for part in found] == [[14.38, None], [0.0781, 0.2344]]
