"""Reports for the default Monday pair (and a few multi-pair views)."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewatch.functions.naming import monitored_names, raw_value_names
from featurewatch.functions.text import SIGNIFICANT, share, transition_type
from featurewatch.operators import cardinality, drift, reports
from featurewatch.operators.incidents import explain_drift
from featurewatch.operators.transitions import TransitionSpec
from featurewatch.operators.value_history import value_intervals
from featurewatch.plans import monitor
from featurewatch.plans.jobs import feature_table
from featurewatch.settings import DEFAULT
from featurewatch.sources.versions import FeatureTable
from featurewatch.workspace import stored


def _default_drift(table: FeatureTable) -> DataFrame:
    return monitor.drift_report(table, table.pair(1, 2))


def flagged_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Per monitored column: drifting categories and the largest change."""
    return reports.flagged_variables(_default_drift(feature_table(spark, folder)))


def top_drifting_categories(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The categories with the largest absolute share change per monitored column."""
    return reports.top_drifting(_default_drift(feature_table(spark, folder)), k)


def new_and_vanished_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Categories present in only one of the two default Monday versions."""
    return reports.new_and_vanished(_default_drift(feature_table(spark, folder)))


def _pair_counts(table: FeatureTable) -> DataFrame:
    """Category counts of the default pair with both sides' row counts, before rounding."""
    specs = monitor.drift_specs(table, [table.pair(1, 2)])
    s = specs[0]
    counts = drift.wide_counts(table.snapshots, specs, table.settings.version_column)
    index = {v: i for i, v in enumerate(sorted({s.pair.latest_version, s.pair.previous_version}))}
    return counts.where(F.col("variable").isin(list(s.variables))).select(
        "variable",
        "category",
        F.col(f"_n{index[s.pair.latest_version]}").alias("freq_latest"),
        F.col(f"_n{index[s.pair.previous_version]}").alias("freq_previous"),
        F.lit(s.latest_rows).alias("_latest_rows"),
        F.lit(s.previous_rows).alias("_previous_rows"),
    ).where((F.col("freq_latest") > 0) | (F.col("freq_previous") > 0))


def population_stability_index(spark: SparkSession, folder: str) -> DataFrame:
    """Population stability index of each monitored column."""
    return reports.stability_index(_pair_counts(feature_table(spark, folder)))


def distribution_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Total variation, Jensen-Shannon divergence and chi-square of each monitored column."""
    return reports.distribution_distance(_pair_counts(feature_table(spark, folder)))


def null_rate_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Change in the share of null cells of each monitored column."""
    table = feature_table(spark, folder)
    (s,) = monitor.drift_specs(table, [table.pair(1, 2)])
    return reports.null_rates(
        table.snapshots, s.pair.latest_version, s.pair.previous_version, s.variables, s.latest_rows, s.previous_rows
    )


def sliced_drift(spark: SparkSession, folder: str, slice_col: str = "hh_region") -> DataFrame:
    """Drift of each monitored column within each region."""
    table = feature_table(spark, folder)
    (s,) = monitor.drift_specs(table, [table.pair(1, 2)])
    columns = [c for c in s.variables if c != slice_col]
    return reports.sliced_drift(
        table.snapshots, s.pair.latest_version, s.pair.previous_version, slice_col, columns, table.settings.threshold
    )


def top_values_high_cardinality(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The most frequent categories of monitored columns with too many values for drift rows."""
    table = feature_table(spark, folder)
    pair = table.pair(1, 2)
    st = table.settings
    versions = [pair.latest_version, pair.previous_version]
    counts = table.require_rows(versions)
    names = monitor.drift_variables(table, pair)
    unresolved, _ = cardinality.unresolved_columns(
        table.snapshots, versions, names, st.max_cardinality, rsd=cardinality.PROOF_RSD
    )
    small = set()
    if unresolved:
        exact = cardinality.collect_counts(cardinality.distinct_counts(table.rows(versions), unresolved))
        small = {c for c in unresolved if max(exact.get((v, c), 0) for v in versions) < st.max_cardinality}
    wide = [c for c in names if c not in small]
    if not wide:
        return spark.range(0).select(
            F.lit("").alias("variable"), F.lit(0).alias("rank"), F.lit("").alias("category"),
            F.lit(0).cast("bigint").alias("freq"), F.lit(0.0).alias("pct"),
        )
    hist = drift.histogram(table.rows([pair.latest_version]), wide)
    ranked = reports.top_per_group(hist, ["variable"], [F.col("freq").desc(), F.col("category").asc()], k)
    return ranked.select(
        "variable", "rank", "category", "freq", share(F.col("freq"), F.lit(counts[pair.latest_version]), 4).alias("pct")
    )


def score_distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of raw values and scores, which drift leaves out."""
    table = feature_table(spark, folder)
    pair = table.pair(1, 2)
    table.require_rows([pair.latest_version, pair.previous_version])
    columns = raw_value_names(table.schema_columns(pair.latest_version), table.schema_columns(pair.previous_version))
    return reports.quantiles(table.snapshots, pair.latest_version, pair.previous_version, columns, [0.1, 0.5, 0.9])


def value_flip_flops(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose value changed one week and changed back the next, over three Mondays."""
    table = feature_table(spark, folder)
    older, newer = table.pairs([(2, 3), (1, 2)])
    # Oldest to newest: ranks 3, 2 and 1.
    versions = [older.previous_version, newer.previous_version, newer.latest_version]
    table.require_rows(versions)
    schemas = [table.schema_columns(v) for v in versions]
    columns = [c for c in monitored_names(schemas[2]) if c in set(schemas[0]) and c in set(schemas[1])]
    values = reports.single_row_values(table.snapshots, table.settings.key, versions, columns)
    return reports.flip_flops(values, columns)


def changed_customers(spark: SparkSession, folder: str, latest_version: int = 27, previous_version: int = 26) -> DataFrame:
    """Customers whose monitored values changed between two versions, and which columns."""
    table = feature_table(spark, folder)
    pair = table.version_pair(latest_version, previous_version)
    columns = monitor.drift_variables(table, pair)
    key = table.settings.key
    values = reports.single_row_values(table.snapshots, key, [latest_version, previous_version], columns)
    return reports.changed_columns(values, key, columns)


# -- transition-derived ------------------------------------------------------------


def _default_counts(table: FeatureTable) -> DataFrame:
    counts, _ = monitor.transition_counts(table, table.pair(1, 2))
    return counts.drop("pair")


def transition_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Per categorical column: stayers, movers, entrants, leavers and both-null pairs."""
    return reports.transition_stability(_default_counts(feature_table(spark, folder)))


def category_flow_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per categorical column and value: customers flowing in, out and staying."""
    return reports.flow_balance(_default_counts(feature_table(spark, folder)))


def category_share_projection(spark: SparkSession, folder: str, variable: str = "hh_segment", steps: int = 4) -> DataFrame:
    """Household segment shares projected ``steps`` weeks ahead with observed transition rates."""
    table = feature_table(spark, folder)
    pair = table.pair(1, 2)
    spec = monitor.TransitionSpec(pair, (variable,))
    counts, _ = monitor.transition_counts(table, pair, specs=[spec])
    return reports.share_projection(counts.where(F.col("variable") == variable), steps)


def multi_week_transitions(spark: SparkSession, folder: str, earlier_ranks=(2, 3, 4, 5)) -> DataFrame:
    """Transitions from each of several earlier Mondays to the latest, in one pass."""
    table = feature_table(spark, folder)
    pairs = table.pairs([(1, r) for r in earlier_ranks])
    matrix = monitor.transition_report(table, pairs)
    return matrix.select("previous_version", "variable", "previous_value", "latest_value", "count", "transition_type")


def mass_reclassification(spark: SparkSession, folder: str, min_share: float = 50.0, min_count: int = 10) -> DataFrame:
    """Weekly moves where most holders of one value moved together to one other value."""
    table = feature_table(spark, folder)
    matrix = monitor.transition_report(table, table.consecutive_pairs())
    hits = matrix.where(
        (F.col("transition_type") == "moved") & (F.col("pct_of_previous") >= min_share) & (F.col("count") >= min_count)
    )
    return hits.select("latest_version", "previous_version", "variable", "previous_value", "latest_value", "count",
                       "pct_of_previous")


def household_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Transitions of the default pair by household: every row of a household pairs with all its rows.

    One placeholder household holds a tenth of all rows; its pairs are counted, never listed.
    """
    table = feature_table(spark, folder, replace(DEFAULT, key="household_id"))
    counts, _ = monitor.transition_counts(table, table.pair(1, 2))
    kind = transition_type(F.col("previous_value"), F.col("latest_value"))
    return counts.select("variable", "previous_value", "latest_value", "count", kind.alias("transition_type"))


def drift_incident_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every flagged drift of the retained weeks with the customers behind it: came, left or rewritten."""
    table = feature_table(spark, folder)
    pairs = table.consecutive_pairs()
    flagged = stored(monitor.drift_report(table, pairs).where(F.col("drift_flag") == SIGNIFICANT), "flagged-drift")
    variables: dict[int, set[str]] = {}
    # At most one row per week and monitored column.
    for row in flagged.select("latest_version", "variable").distinct().collect():
        variables.setdefault(row.latest_version, set()).add(row.variable)
    # Without any flag, the newest pair stands in and the report is empty.
    specs = [TransitionSpec(p, tuple(sorted(variables[p.latest_version]))) for p in pairs if p.latest_version in variables]
    specs = specs or [TransitionSpec(pairs[-1], tuple(monitor.drift_variables(table, pairs[-1])[:1]))]
    return explain_drift(table.snapshots, flagged, specs, table.settings.key, table.version_col)


def value_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's values over the retained Monday versions, one row per unbroken run."""
    table = feature_table(spark, folder)
    days = [(int(r["version"]), r["date"]) for r in table.calendar().orderBy("date").collect()]
    retained = table.retained_versions([v for v, _ in days])
    days = [(v, day) for v, day in days if v in retained]
    columns = {v: monitored_names(table.schema_columns(v), settings=table.settings) for v, _ in days}
    return value_intervals(table.snapshots, table.settings.key, days, columns, table.version_col)


def drift_domain_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Joint drift of the default pair: held-out AUC of a model telling latest rows from previous."""
    from featurewatch.operators.separability import separability

    table = feature_table(spark, folder)
    (s,) = monitor.drift_specs(table, [table.pair(1, 2)])
    return separability(table.snapshots, s.pair.latest_version, s.pair.previous_version, s.variables)
