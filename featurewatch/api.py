"""The weekly monitor's classic entry points, over a :class:`FeatureTable`.

These keep the long-standing call shapes (ranks ``rn1``/``rn2``, a threshold,
cardinality bounds) for teams moving existing jobs over; they delegate to the
operators in :mod:`featurewatch.plans`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from featurewatch.functions.naming import monitored_names
from featurewatch.plans import monitor, weekly
from featurewatch.settings import MonitorSettings
from featurewatch.sources.versions import FeatureTable


def select_monitor_columns(
    df: DataFrame,
    household_prefix: str = "hh_",
    individual_prefix: str = "ind_",
    exclude_suffixes: Sequence[str] = ("_value", "_scr"),
    exclude_extra: Sequence[str] = ("customer_id", "household_id"),
) -> list[str]:
    """Feature columns of ``df`` by the naming rules, in schema order."""
    rules = MonitorSettings(
        include_prefixes=(household_prefix, individual_prefix),
        exclude_suffixes=tuple(exclude_suffixes),
        exclude_names=tuple(exclude_extra),
    )
    return monitored_names(df.columns, None, rules)


def get_monday_snapshots(table: FeatureTable, rn1: int = 1, rn2: int = 2) -> tuple[dict, dict]:
    """``(latest, previous)`` descriptors with ``version`` and ``date``."""
    pair = table.pair(rn1, rn2)
    return (
        {"version": pair.latest_version, "date": pair.latest_week},
        {"version": pair.previous_version, "date": pair.previous_week},
    )


def load_snapshot(table: FeatureTable, version: int) -> DataFrame:
    """One version with exactly its own columns."""
    return table.read(version)


def compute_drift_summary(
    table: FeatureTable,
    monitor_cols: Sequence[str],
    rn1: int = 1,
    rn2: int = 2,
    threshold: float = 5.0,
) -> DataFrame:
    """Drift rows of Monday ranks ``rn1`` (latest) and ``rn2`` (previous) for ``monitor_cols``.

    Requested columns absent from either version are skipped.
    """
    return monitor.drift_report(table, table.pair(rn1, rn2), threshold=threshold, variables=list(monitor_cols))


def compute_crosstab(
    table: FeatureTable,
    id_col: str = "customer_id",
    rn1: int = 1,
    rn2: int = 2,
    min_cardinality: int = 2,
    max_cardinality: int = 20,
    exact: bool = False,
) -> DataFrame:
    """Transition matrix of Monday ranks ``rn1`` and ``rn2`` with estimated (or exact) cardinality."""
    settings = replace(table.settings, key=id_col, min_cardinality=min_cardinality, max_cardinality=max_cardinality)
    scoped = FeatureTable(table.snapshots, table.commits, settings)
    return monitor.transition_report(scoped, scoped.pair(rn1, rn2), exact=exact)


def save_drift_results(spark: SparkSession, summary_df: DataFrame, tables: weekly.MonitorTables) -> None:
    """Overwrite the summary table and upsert the history by ``(variable, latest_version)``."""
    weekly.write_drift(spark, summary_df, tables)


def save_crosstab(crosstab_df: DataFrame, target_path: str) -> None:
    """Overwrite the transition table, clustered by variable."""
    weekly.write_transitions(crosstab_df, target_path)
