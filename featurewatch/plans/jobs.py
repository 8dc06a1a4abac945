"""Version picking, drift and transition jobs over a folder of input tables.

Each job takes ``(spark, folder)``; the folder holds ``feature_commits``,
``feature_snapshots`` and ``drift_history`` as Parquet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurewatch.functions.text import qcol, share
from featurewatch.operators import cardinality, drift, transitions
from featurewatch.operators.reshape import text_long
from featurewatch.plans import monitor
from featurewatch.settings import DEFAULT, MonitorSettings
from featurewatch.sources.tables import load_tables
from featurewatch.sources.versions import FeatureTable


def feature_table(spark: SparkSession, folder: str, settings: MonitorSettings = DEFAULT) -> FeatureTable:
    return load_tables(spark, folder, settings).feature_table()


# -- commit log ---------------------------------------------------------------------


def snapshot_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh-day (Monday) versions, one per date, ranked newest first."""
    return feature_table(spark, folder).calendar().select("date", "version", F.col("rank").cast("int"))


def snapshot_pair(spark: SparkSession, folder: str, latest_rank: int = 1, previous_rank: int = 2) -> DataFrame:
    """The latest and previous versions for two calendar ranks; a missing rank raises."""
    table = feature_table(spark, folder)
    table.pair(latest_rank, previous_rank)
    cal = table.calendar()

    def side(name: str, rank: int) -> DataFrame:
        return cal.where(F.col("rank") == rank).select(F.lit(name).alias("side"), "version", "date")

    return side("latest", latest_rank).unionByName(side("previous", previous_rank))


def version_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged version's columns with their 1-based position."""
    commits = load_tables(spark, folder).commits
    return commits.select("version", F.posexplode("schema_columns").alias("pos", "column_name")).select(
        "version", "column_name", (F.col("pos") + 1).cast("int").alias("position")
    )


def _schema_names(table: FeatureTable, version: int) -> DataFrame:
    return table.commits.where(F.col("version") == version).select(
        F.posexplode("schema_columns").alias("pos", "column_name")
    )


def naming_rule(name: Column, settings: MonitorSettings = DEFAULT) -> Column:
    """Spark form of the drift naming rule, for column lists held in tables."""
    include = F.lit(False)
    for prefix in settings.include_prefixes:
        include = include | name.startswith(prefix)
    exclude = name.isin(list(settings.exclude_names))
    for suffix in settings.exclude_suffixes:
        exclude = exclude | name.endswith(suffix)
    return include & ~exclude


def monitored_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Drift columns of the default pair, in the latest schema's order."""
    table = feature_table(spark, folder)
    pair = table.pair(1, 2)
    latest = _schema_names(table, pair.latest_version).where(naming_rule(F.col("column_name")))
    previous = _schema_names(table, pair.previous_version).select("column_name")
    kept = latest.join(previous, "column_name", "left_semi").groupBy("column_name").agg(F.min("pos").alias("pos"))
    return kept.select("column_name", F.row_number().over(Window.orderBy("pos")).cast("int").alias("position"))


def shared_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Transition candidates of the default pair: shared names except the key, by code point."""
    table = feature_table(spark, folder)
    pair = table.pair(1, 2)
    key = table.settings.key
    for v in (pair.latest_version, pair.previous_version):
        if key not in table.schema_columns(v):
            raise ValueError(f"key column {key!r} missing from version {v}")
    latest = _schema_names(table, pair.latest_version).select("column_name").distinct()
    previous = _schema_names(table, pair.previous_version).select("column_name")
    kept = latest.join(previous, "column_name", "left_semi").where(F.col("column_name") != key)
    return kept.select("column_name", F.row_number().over(Window.orderBy("column_name")).cast("int").alias("position"))


# -- snapshots ---------------------------------------------------------------------


def snapshot_read(spark: SparkSession, folder: str, version: int = 26) -> DataFrame:
    """One version with exactly its own columns; unknown or vacuumed versions raise."""
    return feature_table(spark, folder).read(version)


def long_format(spark: SparkSession, folder: str, columns=(
    "hh_segment", "hh_size", "ind_email_optin", "ind_interests", "ind_loyalty_tier", "ind_propensity_scr"
)) -> DataFrame:
    """The latest Monday version as ``(customer_id, variable, value)`` text rows, nulls kept."""
    table = feature_table(spark, folder)
    pair = table.pair(1, 2)
    data = table.read(pair.latest_version)
    return text_long(data, [table.settings.key], list(columns))


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of every monitored column in the latest Monday version."""
    table = feature_table(spark, folder)
    pair = table.pair(1, 2)
    rows = table.require_rows([pair.latest_version])[pair.latest_version]
    names = monitor.drift_variables(table, pair)
    data = table.rows([pair.latest_version])
    hist = drift.histogram(data, names)
    return hist.select(
        "variable", "category", "freq", share(F.col("freq"), F.lit(rows), 4).alias("pct")
    )


# -- drift ---------------------------------------------------------------------------


def drift_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of the two newest Monday versions at the default threshold."""
    table = feature_table(spark, folder)
    return monitor.drift_report(table, table.pair(1, 2))


def drift_custom_pair(spark: SparkSession, folder: str, latest_rank: int = 2, previous_rank: int = 4,
                      threshold: float = 2.0) -> DataFrame:
    """Drift of caller-chosen Monday ranks and threshold."""
    table = feature_table(spark, folder)
    return monitor.drift_report(table, table.pair(latest_rank, previous_rank), threshold=threshold)


def drift_schema_change(spark: SparkSession, folder: str) -> DataFrame:
    """Drift across versions whose schemas differ; one-sided columns are skipped."""
    return drift_custom_pair(spark, folder, latest_rank=4, previous_rank=7, threshold=5.0)


def drift_by_versions(spark: SparkSession, folder: str, latest_version: int = 27, previous_version: int = 26,
                      threshold: float = 5.0) -> DataFrame:
    """Drift between two explicit versions, stamped with their commit dates."""
    table = feature_table(spark, folder)
    return monitor.drift_report(table, table.version_pair(latest_version, previous_version), threshold=threshold)


def weekly_run_as_of(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 11, 25)) -> DataFrame:
    """Drift of the two newest Mondays on or before ``as_of``."""
    table = feature_table(spark, folder)
    return monitor.drift_report(table, table.pair(1, 2, as_of=as_of))


def drift_all_monday_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of every consecutive pair of retained Monday versions, in one pass."""
    table = feature_table(spark, folder)
    return monitor.drift_report(table, table.consecutive_pairs())


# -- cardinality -------------------------------------------------------------------


def _candidates(table: FeatureTable, pair) -> list[str]:
    from featurewatch.functions.naming import shared_names

    return shared_names(table.schema_columns(pair.latest_version), table.schema_columns(pair.previous_version),
                        table.settings)


def column_cardinality(spark: SparkSession, folder: str, exact: bool = True) -> DataFrame:
    """Distinct non-null values of every candidate column on both sides of the default pair."""
    table = feature_table(spark, folder)
    pair = table.pair(1, 2)
    table.require_rows([pair.latest_version, pair.previous_version])
    return cardinality.pair_cardinality(
        table.snapshots, pair.latest_version, pair.previous_version, _candidates(table, pair),
        exact=exact, rsd=table.settings.sketch_rsd,
    )


def column_cardinality_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As column_cardinality with sketch estimates."""
    return column_cardinality(spark, folder, exact=False)


def categorical_columns(spark: SparkSession, folder: str, exact: bool = True) -> DataFrame:
    """Columns qualifying for transitions on the default pair, with their larger distinct count.

    With ``exact``, a sketch pass first rules out columns that provably have too
    many values, and only the rest are counted exactly.
    """
    table = feature_table(spark, folder)
    pair = table.pair(1, 2)
    table.require_rows([pair.latest_version, pair.previous_version])
    s = table.settings
    columns = _candidates(table, pair)
    if exact:
        columns, _ = cardinality.unresolved_columns(
            table.snapshots, [pair.latest_version, pair.previous_version], columns, s.max_cardinality,
            s.version_column, cardinality.PROOF_RSD,
        )
    if not columns:
        return spark.range(0).select(F.lit("").alias("column_name"), F.lit(0).cast("bigint").alias("distinct_max"))
    counts = cardinality.pair_cardinality(
        table.snapshots, pair.latest_version, pair.previous_version, columns, s.version_column, exact, s.sketch_rsd
    )
    top = F.col("distinct_max")
    return counts.where((top >= s.min_cardinality) & (top < s.max_cardinality)).select(
        F.col("variable").alias("column_name"), "distinct_max"
    )


def categorical_columns_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifying columns with estimated distinct counts."""
    return categorical_columns(spark, folder, exact=False)


# -- transitions ---------------------------------------------------------------------


def entity_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each entity's previous and latest value of every categorical column, pairs repeated."""
    table = feature_table(spark, folder)
    pair = table.pair(1, 2)
    specs = monitor.require_transition_columns(monitor.transition_specs(table, [pair]))
    key = table.settings.key
    return transitions.alignment_rows(table.snapshots, specs, key).select(
        qcol(key), "variable", "previous_value", "latest_value"
    )


def transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs per (variable, previous value, latest value) of the default Monday pair."""
    table = feature_table(spark, folder)
    counts, _ = monitor.transition_counts(table, table.pair(1, 2))
    return counts.drop("pair")


def transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The full transition report of the default Monday pair."""
    table = feature_table(spark, folder)
    return monitor.transition_report(table, table.pair(1, 2))
