"""Subgroup drift against an exhaustive search of a small table. All rows are made up."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest

from featurewatch.operators.subgroups import subgroup_drift
from featurewatch.plans import monitor
from tests.builders import feature_table, mondays

COLUMNS = ["hh_a", "hh_b", "ind_c", "ind_d", "ind_e"]


def rounded(share):
    return float(Decimal(repr(share)).quantize(Decimal("0.0001"), ROUND_HALF_UP))


def exhaustive(sides, threshold=5.0):
    values = [[("(null)" if v is None else str(v)) for v in row] for side in sides for row in side]
    latest, previous = values[: len(sides[0])], values[len(sides[0]) :]
    found = {}
    for size in range(4):
        for columns in combinations(range(len(COLUMNS)), size):
            for wanted in {tuple(row[c] for c in columns) for row in values}:
                group = [[row for row in side if all(row[c] == w for c, w in zip(columns, wanted, strict=True))] for side in (latest, previous)]
                if any(100 * len(part) < 5 * len(side) for part, side in zip(group, (latest, previous), strict=True)):
                    continue
                conditions = tuple(sorted(f"{COLUMNS[c]}={w}" for c, w in zip(columns, wanted, strict=True)))
                for c in set(range(len(COLUMNS))) - set(columns):
                    for text in {row[c] for row in values}:
                        pct = [rounded(100 * sum(row[c] == text for row in part) / len(part)) for part in group]
                        diff = round(pct[0] - pct[1], 4)
                        wider = (found.get((s, COLUMNS[c], text)) for n in range(size) for s in combinations(conditions, n))
                        if abs(diff) > threshold:
                            found[conditions, COLUMNS[c], text] = (diff, any(w and w[0] * diff > 0 for w in wider), len(group[0]), len(group[1]))
    return {key: (diff, *rows) for key, (diff, hidden, *rows) in found.items() if not hidden}


@pytest.mark.parametrize("seed", [1, 2])
def test_search_equals_an_exhaustive_one(spark, seed):
    rng = random.Random(seed)

    def row(latest):
        a, b, c = rng.choice("xyz"), rng.choice(["p", "q", None]), rng.randrange(3)
        # A shift hidden in two subgroups: up in one, down in the other.
        up = (a == "x") == latest
        return a, b, c, rng.random() < (0.8 if up and b == "p" else 0.2 if b == "p" else 0.5), rng.choices(["often", "seldom", "rare"], [80, 18, 2])[0]

    sides = [[row(latest) for _ in range(count)] for latest, count in ((True, 700), (False, 640))]
    table = feature_table(spark, "hh_a string, hh_b string, ind_c int, ind_d boolean, ind_e string", {1: sides[1], 2: sides[0]}, mondays(1, 2))
    spec = monitor.drift_specs(table, [table.pair(1, 2)])[0]
    found = {(tuple(r.conditions), r.variable, r.category): (r.pct_diff, r.rows_latest, r.rows_previous) for r in subgroup_drift(table.snapshots, spec, 5.0).collect()}
    texts = [[tuple(str(v).lower() if isinstance(v, bool) else v for v in r) for r in side] for side in sides]
    assert found == exhaustive(texts)
    assert any(len(conditions) == 2 for conditions, *_ in found)


def test_a_population_without_drift_has_no_rows(spark):
    rows = [("x", 1), ("y", 2), (None, 3)] * 4
    table = feature_table(spark, "hh_a string, hh_b int", {1: rows, 2: rows}, mondays(1, 2))
    spec = monitor.drift_specs(table, [table.pair(1, 2)])[0]
    assert subgroup_drift(table.snapshots, spec, 5.0).count() == 0
