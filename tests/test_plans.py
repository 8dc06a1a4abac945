"""Physical plans stay JVM-side, read only what they need and shuffle as little as planned."""

from __future__ import annotations

import re

import pytest

from featurewatch.operators import audits, transitions
from featurewatch.plans import jobs, monitor, report_jobs
from featurewatch.sinks.tables import add_batch


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def table(spark, data_dir):
    return jobs.feature_table(spark, f"{data_dir}/sf0.01")


def test_drift_is_one_scan_and_one_shuffle(table):
    plan = plan_text(monitor.drift_report(table, table.pair(1, 2)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "PushedFilters: [In(version" in plan


def shuffled_records(node) -> int:
    """Rows that the exchanges of an executed plan have written."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return shuffled_records(node.executedPlan())
    if name.endswith("QueryStage"):
        return shuffled_records(node.plan())
    own = node.metrics().apply("shuffleRecordsWritten").value() if name == "Exchange" else 0
    return own + sum(shuffled_records(node.children().apply(k)) for k in range(node.children().size()))


def test_transitions_shuffle_rows_and_not_single_values(table):
    pair = table.pair(1, 2)
    counts, specs = monitor.transition_counts(table, pair)
    counts.collect()
    rows = table.snapshots.where(table.snapshots.version.isin(pair.latest_version, pair.previous_version)).count()
    assert len(specs[0].variables) > 8
    assert 0 < shuffled_records(counts._jdf.queryExecution().executedPlan()) < 3 * rows
    assert "EvalPython" not in plan_text(counts)


def test_scan_reads_only_needed_columns(table):
    plan = plan_text(monitor.drift_report(table, table.pair(1, 2)))
    assert "crm_note" not in plan and "updated_at" not in plan


def test_top_k_limits_each_group_before_the_shuffle(spark, data_dir):
    df = report_jobs.top_drifting_categories(spark, f"{data_dir}/sf0.01")
    df.collect()
    assert "WindowGroupLimit" in plan_text(df)


def test_removing_repeats_shuffles_rows_once(table):
    rows = audits.without_repeats(table.snapshots)
    assert rows.count() < table.snapshots.count()
    assert plan_text(rows).count("Exchange") == 1


def test_transitions_to_one_version_shuffle_its_rows_once(table):
    pairs = table.pairs([(1, rank) for rank in (2, 3, 4, 5)])
    counts, _ = monitor.transition_counts(table, pairs)
    counts.collect()
    versions = {v for p in pairs for v in (p.latest_version, p.previous_version)}
    rows = table.rows(sorted(versions)).count()
    # Once as keys, to find those with very many rows, and once whole.
    assert shuffled_records(counts._jdf.queryExecution().executedPlan()) < 2.5 * rows


def test_transitions_sort_no_rows_before_they_are_placed(table):
    counts, _ = monitor.transition_counts(table, table.consecutive_pairs())
    plan = plan_text(counts).splitlines()
    placed = [k for k, line in enumerate(plan) if "Exchange hashpartitioning(_key" in line and "REPARTITION_BY_NUM" in line]
    assert placed and not any("Sort" in line for k in placed for line in plan[k + 1 : k + 4])


def test_transitions_are_sorted_in_parts_that_are_never_merged(table):
    counts, _ = monitor.transition_counts(table, table.consecutive_pairs())
    counts.collect()
    plan = plan_text(counts).split("Initial Plan")[0].splitlines()
    placed = [k for k, line in enumerate(plan) if "Exchange hashpartitioning(_key" in line and "REPARTITION" in line]
    assert placed and not any("AQEShuffleRead coalesced" in line for k in placed for line in plan[k - 2 : k])


def test_more_transitions_are_sorted_in_more_parts(table, monkeypatch):
    monkeypatch.setattr(transitions, "PART_VALUES", 1000)
    pair = table.pair(1, 2)
    counts, specs = monitor.transition_counts(table, pair)
    parts = re.findall(r"hashpartitioning\(_key#\w+, (\d+)\), REPARTITION_BY_NUM", plan_text(counts))
    rows = table.snapshots.where(table.snapshots.version.isin(pair.latest_version, pair.previous_version) & table.snapshots[table.settings.key].isNotNull()).count()
    assert parts and all(int(n) * 1000 >= rows * len(specs[0].variables) for n in parts)


def test_value_intervals_shuffle_rows_and_not_single_values(spark, data_dir, table):
    found = report_jobs.value_history_intervals(spark, f"{data_dir}/sf0.01")
    found.collect()
    assert 0 < shuffled_records(found._jdf.queryExecution().executedPlan()) <= table.snapshots.count()


def test_a_batch_is_stored_by_the_tasks_that_read_it(spark, tmp_path):
    rows = spark.range(0, 1000, 1, 4).selectExpr("id", "7 as batch_id")
    for _ in range(2):
        add_batch(rows, str(tmp_path / "rows"))
    assert len(list(tmp_path.glob("rows/batch_id=7/*.parquet"))) == 4
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 1000
