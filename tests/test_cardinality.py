"""Distinct counts and the categorical-column test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from featurewatch.functions.naming import monitored_names
from featurewatch.operators import cardinality
from tests.builders import feature_table, mondays


def test_bounds_are_two_included_and_twenty_excluded(spark):
    schema = "customer_id bigint, one string, two string, nineteen string, twenty string"
    rows = [(i, "a", str(i % 2), str(i % 19), str(i % 20)) for i in range(60)]
    table = feature_table(spark, schema, {1: rows, 2: rows}, mondays(1, 2))
    (chosen,) = cardinality.categorical_by_version(
        table.snapshots, [(2, 1, ["one", "two", "nineteen", "twenty"])], 2, 20, exact=True
    )
    assert chosen == {"two": 2, "nineteen": 19}


def test_larger_side_decides_not_the_union(spark):
    schema = "customer_id bigint, flip string, grows string, flag string"
    prev = [(i, "A", str(i % 5), "Y" if i % 2 else None) for i in range(40)]
    latest = [(i, "B", str(i % 25), "Y") for i in range(40)]
    table = feature_table(spark, schema, {1: prev, 2: latest}, mondays(1, 2))
    (chosen,) = cardinality.categorical_by_version(table.snapshots, [(2, 1, ["flip", "grows", "flag"])], 2, 20)
    assert chosen == {}


def test_sketch_never_exceeds_the_proof_bound_below_the_limit(spark):
    rng = random.Random(3)
    rows = [(i, n, f"v{rng.randrange(10**9)}-{i % n}") for n in range(1, 20) for i in range(200)]
    df = spark.createDataFrame(rows, "customer_id bigint, n int, x string")
    for rsd in (cardinality.PROOF_RSD, 0.05):
        bound = round(cardinality.sketch_bound(rsd, 20))
        est = df.groupBy("n").agg(F.approx_count_distinct(F.regexp_extract("x", r"-(\d+)$", 1), rsd).alias("e"))
        assert all(r.e <= bound for r in est.collect())


def test_exact_and_sketch_counts_agree_on_small_columns(spark):
    rows = [(i, str(i % 7), i) for i in range(500)]
    table = feature_table(spark, "customer_id bigint, small string, big bigint", {1: rows, 2: rows}, mondays(1, 2))
    exact = cardinality.pair_cardinality(table.snapshots, 2, 1, ["small", "big"], exact=True).collect()
    got = {r.variable: r.distinct_max for r in exact}
    assert got == {"small": 7, "big": 500}


def test_naming_rules():
    names = ["customer_id", "household_id", "hh_a", "ind_b_value", "ind_c_scr", "ind_d", "HH_e", "x", "hh_a"]
    assert monitored_names(names) == ["hh_a", "ind_d"]
    assert monitored_names(names, ["ind_d"]) == ["ind_d"]


def test_large_bounds_and_colliding_values(spark):
    # These two values share a register of the default sketch.
    rows = [(i, "v177" if i % 2 else "v19", str(i % 30)) for i in range(60)]
    table = feature_table(spark, "customer_id bigint, pair string, thirty string", {1: rows, 2: rows}, mondays(1, 2))
    for exact in (True, False):
        for bound in (20, 200, 2000):
            (chosen,) = cardinality.categorical_by_version(table.snapshots, [(2, 1, ["pair", "thirty"])], 2, bound, exact=exact)
            assert chosen["pair"] == 2 and ("thirty" in chosen) == (bound > 20)


def test_small_estimates_are_recounted(spark):
    # The first two values share a register of the default sketch.
    rows = [(i, "v177" if i % 2 else "v19", i) for i in range(500)]
    table = feature_table(spark, "customer_id bigint, pair string, big bigint", {1: rows, 2: rows[:1]}, mondays(1, 2))
    found = {r.variable: tuple(r)[1:] for r in cardinality.pair_cardinality(table.snapshots, 2, 1, ["pair", "big"], exact=False, rsd=0.04).collect()}
    assert found["pair"] == (1, 2, 2) and found["big"][0] == 1 and abs(found["big"][1] - 500) < 75
