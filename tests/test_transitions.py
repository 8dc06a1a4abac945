"""Transition semantics: pairing by key, repeated and null keys, labels and shares."""

from __future__ import annotations

import itertools
import random

from featurewatch.operators import transitions
from featurewatch.plans import monitor, report_jobs
from tests.builders import feature_table, mondays
from tests.test_drift import LATEST, PAIR_SCHEMA, PREVIOUS


def matrix_rows(table):
    report = monitor.transition_report(table, table.pair(1, 2))
    return {(r.variable, r.previous_value, r.latest_value): r for r in report.collect()}


def test_hand_sized_pair(spark):
    table = feature_table(spark, PAIR_SCHEMA, {1: PREVIOUS, 2: LATEST}, mondays(1, 2))
    got = matrix_rows(table)
    expected = {
        ("hh_tier", "bronze", None): (1, 100.0, 50.0, "missing_in_latest"),
        ("hh_tier", "gold", "gold"): (1, 50.0, 33.33, "stayed"),
        ("hh_tier", "gold", "silver"): (1, 50.0, 50.0, "moved"),
        ("hh_tier", "silver", "silver"): (1, 50.0, 50.0, "stayed"),
        ("hh_tier", "silver", None): (1, 50.0, 50.0, "missing_in_latest"),
        ("hh_tier", None, "gold"): (2, 66.67, 66.67, "new_in_latest"),
        ("hh_tier", None, "platinum"): (1, 33.33, 100.0, "new_in_latest"),
        ("ind_band", "1", "1"): (2, 66.67, 66.67, "stayed"),
        ("ind_band", "1", None): (1, 33.33, 33.33, "missing_in_latest"),
        ("ind_band", "2", "2"): (2, 100.0, 100.0, "stayed"),
        ("ind_band", None, "1"): (1, 33.33, 33.33, "new_in_latest"),
        ("ind_band", None, None): (2, 66.67, 66.67, "both_null"),
    }
    assert set(got) == set(expected)
    for key, (count, out_pct, in_pct, kind) in expected.items():
        r = got[key]
        assert (r["count"], r.pct_of_previous, r.pct_of_latest, r.transition_type) == (count, out_pct, in_pct, kind)


def test_repeated_and_null_keys_multiply(spark):
    schema = "customer_id bigint, ind_x string"
    prev = [(1, "a"), (1, "b"), (None, "a")]
    latest = [(1, "a"), (1, "a"), (None, "a")]
    table = feature_table(spark, schema, {1: prev, 2: latest}, mondays(1, 2))
    spec = transitions.TransitionSpec(table.pair(1, 2), ("ind_x",))
    counts, _ = monitor.transition_counts(table, table.pair(1, 2), specs=[spec])
    got = {(r.previous_value, r.latest_value): r["count"] for r in counts.collect()}
    assert got == {("a", "a"): 2, ("b", "a"): 2, ("a", None): 1, (None, "a"): 1}


def brute_force(prev, latest):
    """Pair every row with every row of the same non-null key; lone rows pair with null."""
    out = {}
    keys_p = {k for k, _ in prev if k is not None}
    keys_l = {k for k, _ in latest if k is not None}

    def add(p, l, n=1):
        out[(p, l)] = out.get((p, l), 0) + n

    for (kp, vp), (kl, vl) in itertools.product(prev, latest):
        if kp is not None and kp == kl:
            add(vp, vl)
    for k, v in prev:
        if k is None or k not in keys_l:
            add(v, None)
    for k, v in latest:
        if k is None or k not in keys_p:
            add(None, v)
    return out


def test_matches_brute_force_on_random_pairs(spark):
    rng = random.Random(7)
    values = ["a", "b", "c", None]
    keys = [1, 2, 3, 4, 5, None]
    prev = [(rng.choice(keys), rng.choice(values)) for _ in range(40)]
    latest = [(rng.choice(keys), rng.choice(values)) for _ in range(40)]
    table = feature_table(spark, "customer_id bigint, ind_x string", {1: prev, 2: latest}, mondays(1, 2))
    spec = transitions.TransitionSpec(table.pair(1, 2), ("ind_x",))
    counts, _ = monitor.transition_counts(table, table.pair(1, 2), specs=[spec])
    got = {(r.previous_value, r.latest_value): r["count"] for r in counts.collect()}
    assert got == brute_force(prev, latest)


def test_identical_unique_snapshots_only_stay(spark):
    rows = [(i, ["x", "y", None][i % 3]) for i in range(30)]
    table = feature_table(spark, "customer_id bigint, ind_x string", {1: rows, 2: rows}, mondays(1, 2))
    kinds = {r.transition_type for r in matrix_rows(table).values()}
    assert kinds <= {"stayed", "both_null"}


def test_several_pairs_in_one_pass(spark):
    schema = "customer_id bigint, ind_x string"
    v1 = [(1, "a"), (2, "a")]
    v2 = [(1, "b"), (2, "a")]
    v3 = [(1, "b"), (2, "b")]
    table = feature_table(spark, schema, {1: v1, 2: v2, 3: v3}, mondays(1, 2, 3))
    pairs = table.consecutive_pairs()
    report = monitor.transition_report(table, pairs).collect()
    by_pair = {(r.latest_version, r.previous_value, r.latest_value): r["count"] for r in report}
    assert by_pair == {(2, "a", "b"): 1, (2, "a", "a"): 1, (3, "b", "b"): 1, (3, "a", "b"): 1}


def test_hot_key_counts_are_products(spark):
    """One key holds most rows; its pairs are counted by multiplication, not listed."""
    prev = [(1, "abc"[i % 3]) for i in range(3000)] + [(k, "a") for k in range(2, 50)]
    latest = [(1, "ab"[i % 2]) for i in range(2000)] + [(k, "b") for k in range(2, 50)]
    table = feature_table(spark, "customer_id bigint, ind_x string", {1: prev, 2: latest}, mondays(1, 2))
    spec = transitions.TransitionSpec(table.pair(1, 2), ("ind_x",))
    counts, _ = monitor.transition_counts(table, table.pair(1, 2), specs=[spec])
    got = {(r.previous_value, r.latest_value): r["count"] for r in counts.collect()}
    expected = {(p, l): 1000 * 1000 for p in "abc" for l in "ab"}
    expected[("a", "b")] += 48
    assert got == expected


def test_copies_of_a_pair_are_listed_in_full(spark):
    rows = {1: [(1, "a")] * 150 + [(2, "a")], 2: [(1, "b")] * 140 + [(2, "b"), (None, "c")]}
    table = feature_table(spark, "customer_id bigint, ind_x string", rows, mondays(1, 2))
    listed = transitions.alignment_rows(table.snapshots, [transitions.TransitionSpec(table.pair(1, 2), ("ind_x",))], "customer_id")
    got = {tuple(r)[1:5]: r["count"] for r in listed.groupBy(listed.columns).count().collect()}
    assert got == {(1, "ind_x", "a", "b"): 150 * 140, (2, "ind_x", "a", "b"): 1, (None, "ind_x", None, "c"): 1}


def test_missing_key_fails_transitions_but_not_drift(spark):
    import datetime as dt

    import pytest

    rows = {1: [(1, "a"), (2, "b")], 2: [(1, "a"), (2, "a")]}
    schemas = {1: ["customer_id", "ind_x"], 2: ["ind_x"]}
    table = feature_table(spark, "customer_id bigint, ind_x string", rows,
                          {1: dt.datetime(2024, 1, 1), 2: dt.datetime(2024, 1, 8)}, schemas)
    with pytest.raises(ValueError):
        monitor.transition_specs(table, [table.pair(1, 2)])
    assert monitor.drift_report(table, table.pair(1, 2)).count() == 2


def test_null_and_sentinel_text_stay_apart(spark):
    rows_prev = [(1, None), (2, "(null)"), (3, "a")]
    rows_latest = [(1, "(null)"), (2, "(null)"), (3, None)]
    table = feature_table(spark, "customer_id bigint, ind_x string", {1: rows_prev, 2: rows_latest}, mondays(1, 2))
    got = {k[1:]: r.transition_type for k, r in matrix_rows(table).items()}
    assert got == {(None, "(null)"): "new_in_latest", ("(null)", "(null)"): "stayed", ("a", None): "missing_in_latest"}


def test_awkward_column_names(spark):
    schema = "customer_id bigint, `ind_a.b` string, variable string, `count` string"
    prev = [(1, "x", "p", "c1"), (2, "y", "q", "c2")]
    latest = [(1, "y", "p", "c1"), (2, "y", "q", "c1")]
    table = feature_table(spark, schema, {1: prev, 2: latest}, mondays(1, 2))
    got = {k: r["count"] for k, r in matrix_rows(table).items()}
    assert got[("ind_a.b", "x", "y")] == 1 and got[("variable", "p", "p")] == 1 and got[("count", "c2", "c1")] == 1


def test_keys_with_very_many_rows_give_the_same_counts(spark, data_dir, monkeypatch):
    def counts():
        return sorted(map(tuple, report_jobs.household_transitions(spark, f"{data_dir}/sf0.001").collect()), key=repr)

    expected = counts()
    monkeypatch.setattr(transitions, "CROWD", 3)
    assert counts() == expected
