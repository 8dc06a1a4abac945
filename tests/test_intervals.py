"""Standard errors of share changes against many draws of customers. All rows are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from featurewatch.operators.intervals import drift_intervals
from featurewatch.plans import monitor
from tests.builders import feature_table, mondays

SCHEMA = "customer_id bigint, hh_a string, ind_b int"


def people(seed, count=400):
    """Rows of two versions: some customers repeat, leave, join or change; some rows have no id."""
    rng, sides = random.Random(seed), {1: [], 2: []}
    for k in range(count):
        a, b = rng.choice(["x", "x", "y", None]), rng.randrange(3)
        for version, rows in sides.items():
            if rng.random() < 0.9:
                changed = version == 2 and rng.random() < 0.3
                rows += [(k if k % 20 else None, "z" if changed else a, b)] * rng.choice([1, 1, 1, 2, 5 if k % 50 == 3 else 1])
    return sides


def test_errors_equal_those_of_many_draws(spark):
    sides = people(3)
    table = feature_table(spark, SCHEMA, sides, mondays(1, 2))
    spec = monitor.drift_specs(table, [table.pair(1, 2)])[0]
    found = {(r.variable, r.category): r for r in drift_intervals(table.snapshots, spec, 5.0, "customer_id").collect()}

    customers = defaultdict(lambda: ([], []))
    for version, rows in sides.items():
        for k, row in enumerate(rows):
            customers[(row[0],) if row[0] is not None else (None, version, k)][version - 1].append(row)
    draws = np.random.default_rng(1).multinomial(len(customers), [1 / len(customers)] * len(customers), 6000)
    rows_of = np.array([[len(side) for side in c] for c in customers.values()])
    for (variable, text), r in found.items():
        place = ["customer_id", "hh_a", "ind_b"].index(variable)
        held = np.array([[sum(("(null)" if row[place] is None else str(row[place])) == text for row in side) for side in c] for c in customers.values()])
        shares = 100 * (draws @ held) / (draws @ rows_of)
        assert abs(r.std_error - (shares[:, 1] - shares[:, 0]).std()) < 0.08 * r.std_error
        assert r.low < r.pct_diff < r.high
    assert {r.verdict for r in found.values()} >= {"drifted", "stable"}


def test_intervals_cover_the_true_change(spark):
    covered = []
    for seed in range(8):
        table = feature_table(spark, SCHEMA, people(seed + 10), mondays(1, 2))
        spec = monitor.drift_specs(table, [table.pair(1, 2)])[0]
        # Three in ten customers become z, wherever they were before.
        covered += [r.low < 30 < r.high for r in drift_intervals(table.snapshots, spec, 5.0, "customer_id").where("category = 'z'").collect()]
    assert len(covered) == 8 and sum(covered) >= 6
