"""The weekly monitoring run and its building blocks over stored tables.

A run resolves the version pair and the run time once, chooses and checks both
column sets before any write, then:

1. overwrites the drift summary table,
2. upserts the drift history by ``(variable, latest_version)`` from the stored
   summary (so the history holds exactly the summary's rows and run time),
3. overwrites the transition table, clustered by variable.

Every step is repeatable: rerunning after a stop at any point, or rerunning a
finished week, leaves the tables of one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewatch.operators.drift import DRIFT_COLUMNS, run_time_now
from featurewatch.operators.transitions import TRANSITION_COLUMNS
from featurewatch.plans import monitor
from featurewatch.sinks.catalog import replace_named_table, upsert_named_groups
from featurewatch.sinks.tables import overwrite_table, read_grouped_table, upsert_groups
from featurewatch.sources.versions import FeatureTable, SnapshotPair


@dataclass(frozen=True)
class MonitorTables:
    """Paths, or catalog names, of the three result tables."""

    summary: str
    history: str
    transitions: str

    @classmethod
    def under(cls, folder: str) -> "MonitorTables":
        return cls(f"{folder}/drift_summary", f"{folder}/drift_history", f"{folder}/transitions")


def seed_history(history: DataFrame, path: str) -> None:
    """Store an existing history (with its repeated rows) as a grouped table."""
    upsert_groups(history.select(*DRIFT_COLUMNS, *[c for c in history.columns if c not in DRIFT_COLUMNS]), path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return read_grouped_table(spark, path, DRIFT_COLUMNS)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_drift(spark: SparkSession, drift_rows: DataFrame, tables: MonitorTables) -> None:
    """Overwrite the summary, then upsert the history from the stored summary."""
    overwrite_table(drift_rows, tables.summary)
    upsert_groups(read_summary(spark, tables.summary), tables.history)


def write_transitions(rows: DataFrame, path: str) -> None:
    overwrite_table(rows.select(*TRANSITION_COLUMNS), path, cluster_by=["variable"])


def weekly_drift(
    table: FeatureTable,
    tables: MonitorTables,
    pair: SnapshotPair | None = None,
    run_time: dt.datetime | None = None,
    variables=None,
) -> DataFrame:
    """Drift of the pair written to the summary and upserted into the history; returns the history."""
    spark = table.spark
    pair = pair or table.pair(1, 2)
    rows = monitor.drift_report(table, pair, run_time=run_time or run_time_now(), variables=variables)
    write_drift(spark, rows, tables)
    return read_history(spark, tables.history)


def weekly_transitions(
    table: FeatureTable,
    path: str,
    pair: SnapshotPair | None = None,
    exact: bool = False,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Transition matrix of the pair written over the transition table; returns the stored rows.

    Fails before writing when no column qualifies.
    """
    pair = pair or table.pair(1, 2)
    rows = monitor.transition_report(table, pair, exact=exact, run_time=run_time or run_time_now())
    write_transitions(rows, path)
    return table.spark.read.parquet(path).select(*TRANSITION_COLUMNS)


def weekly_results(
    table: FeatureTable, latest_rank: int, previous_rank: int, exact: bool, run_time: dt.datetime | None
) -> tuple[DataFrame, DataFrame]:
    """Drift and transition rows of one run; fails before any write when either has no column."""
    pair = table.pair(latest_rank, previous_rank)
    run_time = run_time or run_time_now()
    drift_specs = monitor.drift_specs(table, [pair])
    if not drift_specs[0].variables:
        raise RuntimeError("no monitored column is present in both versions")
    transition_specs = monitor.require_transition_columns(monitor.transition_specs(table, [pair], exact=exact))
    drift_rows = monitor.drift_report(table, pair, run_time=run_time)
    return drift_rows, monitor.transition_report(table, pair, run_time=run_time, specs=transition_specs)


def weekly_run(
    table: FeatureTable,
    tables: MonitorTables,
    latest_rank: int = 1,
    previous_rank: int = 2,
    exact: bool = False,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """The full weekly run; returns row counts per table and variable afterwards."""
    drift_rows, transition_rows = weekly_results(table, latest_rank, previous_rank, exact, run_time)
    write_drift(table.spark, drift_rows, tables)
    write_transitions(transition_rows, tables.transitions)
    return table_row_counts(table.spark, tables)


def weekly_run_by_name(
    table: FeatureTable,
    names: MonitorTables,
    latest_rank: int = 1,
    previous_rank: int = 2,
    exact: bool = False,
    run_time: dt.datetime | None = None,
) -> None:
    """The full weekly run with ``names`` of catalog tables in place of paths."""
    drift_rows, transition_rows = weekly_results(table, latest_rank, previous_rank, exact, run_time)
    replace_named_table(drift_rows, names.summary)
    upsert_named_groups(table.spark.table(names.summary), names.history)
    replace_named_table(transition_rows, names.transitions, cluster_by=["variable"])


def table_row_counts(spark: SparkSession, tables: MonitorTables) -> DataFrame:
    """``(table_name, variable, rows)`` of the three stored tables."""
    parts = [
        ("summary", read_summary(spark, tables.summary)),
        ("history", read_history(spark, tables.history)),
        ("transitions", spark.read.parquet(tables.transitions)),
    ]
    out = None
    for name, df in parts:
        counted = df.groupBy("variable").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "variable", "rows"
        )
        out = counted if out is None else out.unionByName(counted)
    return out
