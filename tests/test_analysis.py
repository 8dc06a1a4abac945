"""Reports on dependence, scores, levels, renamed columns and week ranges against plain versions. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from featurewatch.operators.change_points import best_runs, share_levels
from featurewatch.operators.dependence import dependence, strongest_tree
from featurewatch.operators.renamed import match_columns
from featurewatch.operators.scores import decompose_shift, transport_distance
from featurewatch.operators.transitions import TransitionSpec
from featurewatch.operators.week_sketches import add_week, distinct_in_ranges
from tests.builders import feature_table, mondays

SCHEMA = "hh_a string, hh_b int, hh_c boolean, ind_x_value double, ind_y_scr int"


@pytest.fixture(scope="module")
def versions():
    rng = random.Random(6)

    def row(shift):
        a = rng.choice(["s", "S", "null", None])
        return a, rng.randrange(3) if a != "s" else shift, rng.random() < 0.5, rng.choice([None, math.nan, math.inf, 0.1, -2.5, rng.gauss(shift, 1), rng.gauss(0, 1)]), rng.randrange(5)

    found = {v: [row(v) for _ in range(300 + 50 * v)] for v in (1, 2, 3)}
    found[2] += found[2][:20]
    return found


@pytest.fixture(scope="module")
def table(spark, versions):
    return feature_table(spark, SCHEMA, versions, mondays(1, 2, 3))


def finite(rows, place):
    return [float(r[place]) for r in rows if r[place] is not None and math.isfinite(r[place])]


def test_transport_distance_equals_the_sorted_list_formula(spark, table, versions):
    pairs = [table.pair(1, 2), table.pair(2, 3)]
    specs = [TransitionSpec(p, ("ind_x_value", "ind_y_scr")) for p in pairs]
    found = {(r.latest_version, r.variable): r for r in transport_distance(table.snapshots, specs).collect()}
    assert len(found) == 4
    for (latest, name), r in found.items():
        sides = [finite(versions[v], 3 if name == "ind_x_value" else 4) for v in (latest, latest - 1)]
        points = sorted({*sides[0], *sides[1]})
        shares = [np.searchsorted(np.sort(side), points, "right") / len(side) for side in sides]
        assert r.distance == pytest.approx(float((np.abs(shares[0] - shares[1])[:-1] * np.diff(points)).sum()))
        assert r.mean_diff == pytest.approx(np.mean(sides[0]) - np.mean(sides[1])) and r.distance >= abs(r.mean_diff)
        assert (r.values_latest, r.values_previous) == (len(sides[0]), len(sides[1]))


def test_transport_distance_of_equal_moved_and_missing_values(spark):
    rows = [(float(k % 7), float(k), None) for k in range(40)]
    moved = [(a, b + 2.5, 1.0) for a, b, _ in rows * 2]
    table = feature_table(spark, "a_value double, b_value double, c_value double", {1: rows, 2: moved}, mondays(1, 2))
    found = {r.variable: tuple(r)[3:] for r in transport_distance(table.snapshots, [TransitionSpec(table.pair(1, 2), ("a_value", "b_value", "c_value"))]).collect()}
    assert found == {"a_value": (80, 40, 0.0, 0.0), "b_value": (80, 40, 2.5, 2.5), "c_value": (80, 0, None, None)}


def test_both_effects_add_up_to_the_change_of_the_mean(spark, table, versions):
    found = decompose_shift(table.snapshots, table.pair(1, 2), ["ind_x_value"], ["hh_a", "hh_b"]).collect()
    assert len(found) == 2
    for r in found:
        place = ["hh_a", "hh_b"].index(r.variable)
        groups = [{} for _ in range(2)]
        for side, version in zip(groups, (3, 2), strict=True):
            for row in versions[version]:
                if finite([row], 3):
                    side.setdefault(row[place], []).append(row[3])
        sizes = [sum(map(len, side.values())) for side in groups]
        mix = 0.0
        for text in {*groups[0], *groups[1]}:
            scores = [side.get(text) for side in groups]
            means = [np.mean(x or y) for x, y in (scores, scores[::-1])]
            mix += (len(scores[0] or ()) / sizes[0] - len(scores[1] or ()) / sizes[1]) * sum(means) / 2
        assert r.mix_effect == pytest.approx(mix)
        assert r.mix_effect + r.score_effect == pytest.approx(r.mean_latest - r.mean_previous)


def test_dependence_equals_plain_mutual_information(spark, table, versions):
    columns = ["hh_a", "hh_b", "hh_c", "ind_y_scr"]
    found = {(r.variable_a, r.variable_b): r for r in dependence(table.snapshots, table.pair(1, 2), columns).collect()}
    assert set(found) == set(combinations(columns, 2))
    for side, version in (("latest", 3), ("previous", 2)):
        rows, sums = [(r[0], r[1], r[2], r[4]) for r in versions[version]], {}
        for (i, a), (j, b) in combinations(enumerate(columns), 2):
            joint, first, second = Counter((r[i], r[j]) for r in rows), Counter(r[i] for r in rows), Counter(r[j] for r in rows)
            sums[a, b] = sum(n / len(rows) * math.log(n * len(rows) / first[x] / second[y]) for (x, y), n in joint.items())
            assert found[a, b][f"mi_{side}"] == pytest.approx(sums[a, b], abs=2e-9)
        trees = [t for t in combinations(sums, 3) if len(strongest_tree(dict.fromkeys(t, 1.0))) == 3]
        best = max(trees, key=lambda t: sum(sums[p] for p in t))
        assert {p for p, r in found.items() if r[f"in_tree_{side}"]} == set(best)


def test_ties_in_the_tree_go_by_name():
    assert strongest_tree({("b", "c"): 1.0, ("a", "c"): 1.0, ("a", "b"): 1.0}) == {("a", "b"), ("a", "c")}


def test_runs_equal_those_of_all_cuts():
    rng = random.Random(9)
    for _ in range(300):
        count, penalty = rng.randrange(1, 9), rng.choice([1.0, 25.0])
        shares = np.array([rng.choice([0, 5, 10, rng.uniform(0, 30)]) for _ in range(count)])
        cuts = [(0, *c, count) for n in range(count) for c in combinations(range(1, count), n)]
        cost = {c: round(sum(((shares[a:b] - shares[a:b].mean()) ** 2).sum() + penalty for a, b in zip(c, c[1:])), 9) for c in cuts}
        best = min(cuts, key=lambda c: (cost[c], len(c), c))
        assert best_runs(shares, penalty) == list(zip(best, best[1:]))


def test_levels_of_a_history_with_gaps(spark):
    week = [dt.date(2024, 1, 1) + dt.timedelta(weeks=k) for k in range(6)]
    rows = [("v", "a", week[k], share) for k, share in enumerate([10.0, 12.0, None, 40.0, 42.0, 41.0])] + [("v", "b", week[5], 3.0), ("v", "b", week[5], 5.0)]
    found = share_levels(spark.createDataFrame(rows, "variable string, category string, latest_week date, pct_latest double")).orderBy("category", "first_week").collect()
    assert [tuple(r)[1:] for r in found] == [("a", week[0], week[1], 2, 11.0, None), ("a", week[3], week[5], 3, 41.0, 30.0), ("b", week[0], week[5], 6, pytest.approx(4 / 6), None)]


def test_a_renamed_column_is_found_by_its_values(spark):
    rng = random.Random(1)
    old = [(rng.randrange(6), rng.choice(["web", "shop", None]), rng.randrange(10**6), None) for _ in range(2000)]
    new = [(f"other{k}", c, b if rng.random() < 0.9 else "mail", a) for k, (a, b, c, _) in enumerate(rng.sample(old, 1800))]
    found = match_columns(spark.createDataFrame(old, "size int, channel string, id int, empty string"), spark.createDataFrame(new, "size string, key int, way string, persons int"))
    assert {(r.old_name, r.new_name): round(r.similarity, 1) for r in found.collect()} == {("size", "persons"): 1.0, ("channel", "way"): 0.9, ("id", "key"): 0.9}


def test_week_ranges_from_stored_summaries(spark, tmp_path):
    path, weeks = str(tmp_path / "weeks"), [dt.date(2024, 1, 1) + dt.timedelta(weeks=k) for k in range(3)]
    values = [range(0, 90), range(50, 100), range(5000, 25000)]
    for k in (2, 0, 1, 0):
        rows = spark.createDataFrame([(v, [0.0, -0.0, math.nan][v % 3], None) for v in values[k]], "id bigint, x double, empty string")
        add_week(rows, rows.columns if k else ["id", "x"], weeks[k], path)
    found = {(weeks.index(r.first_week), weeks.index(r.last_week), r.variable): r.distinct_values for r in distinct_in_ranges(spark, path).collect()}
    for a, b in ((0, 0), (0, 1), (1, 1), (0, 2), (1, 2), (2, 2)):
        exact = len(set().union(*values[a : b + 1]))
        assert abs(found[a, b, "id"] - exact) <= (0.05 * exact if exact > 100 else 0)
        assert found[a, b, "x"] == 2 and found.get((a, b, "empty")) == (0 if b else None)
