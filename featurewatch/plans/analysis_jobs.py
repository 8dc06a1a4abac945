"""Deeper questions about the weekly versions: where drift hides, what belongs together, and what moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurewatch.functions.naming import raw_value_names, shared_names
from featurewatch.operators.change_points import share_levels
from featurewatch.operators.dependence import dependence
from featurewatch.operators.history import repair_history
from featurewatch.operators.intervals import drift_intervals
from featurewatch.operators.reissued import match_reissued, with_first_ids
from featurewatch.operators.scores import decompose_shift, transport_distance
from featurewatch.operators.subgroups import subgroup_drift
from featurewatch.operators.transitions import TransitionSpec
from featurewatch.operators.week_sketches import add_week, distinct_in_ranges
from featurewatch.plans import monitor
from featurewatch.plans.jobs import feature_table
from featurewatch.sinks.tables import overwrite_table
from featurewatch.sources.tables import load_tables
from featurewatch.sources.versions import FeatureTable
from featurewatch.workspace import new_folder, stored


def subgroup_drift_search(spark: SparkSession, folder: str) -> DataFrame:
    """The most general groups of customers in which a category drifted between the default Monday versions."""
    table = feature_table(spark, folder)
    spec = monitor.drift_specs(table, [table.pair(1, 2)])[0]
    return subgroup_drift(table.snapshots, spec, table.settings.threshold, version_col=table.settings.version_column)


def drift_confidence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """How sure each share change of the default Monday versions is, and whether it clears the threshold."""
    table = feature_table(spark, folder)
    spec, settings = monitor.drift_specs(table, [table.pair(1, 2)])[0], table.settings
    return drift_intervals(table.snapshots, spec, settings.threshold, settings.key, settings.version_column)


def reissued_customers(table: FeatureTable, transitions: str | None = None) -> DataFrame:
    """Customers of the default Monday pair who came back under a new id, with the chance that each match is right.

    The pair's transitions are stored under the path ``transitions``, with matched customers joined.
    """
    settings, pair = table.settings, table.pair(1, 2)
    names = shared_names(table.schema_columns(pair.latest_version), table.schema_columns(pair.previous_version), settings)
    columns = [c for c in names if c not in settings.exclude_names]
    matched = stored(match_reissued(table.snapshots, pair, settings.key, columns, settings.version_column), "reissued-customers")
    joined = FeatureTable(with_first_ids(table.snapshots, matched, pair, settings.key, settings.version_column), table.commits, settings)
    path = transitions or new_folder(table.spark, "transitions-of-reissued")
    overwrite_table(monitor.transition_report(joined, pair), path, cluster_by=["variable"])
    return matched


def distinct_by_week_range(spark: SparkSession, folder: str, summaries: str | None = None) -> DataFrame:
    """Distinct values of every column over every range of Monday versions, from one stored summary per week and column."""
    table = feature_table(spark, folder)
    path = summaries or new_folder(spark, "week-summaries")
    days = table.calendar().collect()
    retained = table.retained_versions([int(d["version"]) for d in days])
    for day in days:
        if day["version"] in retained:
            add_week(table.rows([int(day["version"])]), table.schema_columns(int(day["version"])), day["date"], path)
    return distinct_in_ranges(spark, path)


def dependence_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Which categorical columns began or ceased to depend on each other between the default Monday versions."""
    table = feature_table(spark, folder)
    spec = monitor.require_transition_columns(monitor.transition_specs(table, [table.pair(1, 2)]))[0]
    return dependence(table.snapshots, spec.pair, spec.variables, table.settings.version_column)


def share_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Lasting levels of every category's share in the stored drift history."""
    return share_levels(repair_history(load_tables(spark, folder).history))


def score_transport_distance(spark: SparkSession, folder: str) -> DataFrame:
    """How far each raw value and score moved as a whole, for every consecutive Monday pair."""
    table = feature_table(spark, folder)
    pairs = table.consecutive_pairs()
    named = [(p, raw_value_names(table.schema_columns(p.latest_version), table.schema_columns(p.previous_version), table.settings)) for p in pairs]
    return transport_distance(table.snapshots, [TransitionSpec(p, tuple(names)) for p, names in named], table.settings.version_column)


def score_shift_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each score's change comes from a changed mix of customers, and how much from changed scores."""
    table = feature_table(spark, folder)
    pair = table.pair(1, 2)
    scores = raw_value_names(table.schema_columns(pair.latest_version), table.schema_columns(pair.previous_version), table.settings)
    return decompose_shift(table.snapshots, pair, scores, monitor.drift_variables(table, pair), table.settings.version_column)
