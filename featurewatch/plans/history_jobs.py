"""Jobs that write and read the summary, transition and history tables.

Each job works in a fresh folder under the session's checkpoint folder and
starts its history from the stored ``drift_history`` input table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewatch.functions.text import SIGNIFICANT
from featurewatch.operators import history as hist
from featurewatch.operators.drift import DRIFT_COLUMNS, run_time_now
from featurewatch.operators.transitions import TRANSITION_COLUMNS
from featurewatch.plans import monitor, weekly
from featurewatch.plans.jobs import feature_table
from featurewatch.sinks.tables import overwrite_table, read_grouped_table, upsert_groups
from featurewatch.sources.tables import load_tables, table_path
from featurewatch.sources.versions import FeatureTable
from featurewatch.workspace import new_folder

AS_OF = dt.date(2024, 11, 25)


def _start(spark: SparkSession, folder: str, name: str, seed: bool = True) -> weekly.MonitorTables:
    tables = weekly.MonitorTables.under(new_folder(spark, name))
    if seed:
        weekly.seed_history(load_tables(spark, folder).history, tables.history)
    return tables


def summary_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write two summaries in a row; the table holds only the second, with its schema."""
    table = feature_table(spark, folder)
    tables = _start(spark, folder, "summary", seed=False)
    overwrite_table(monitor.drift_report(table, table.pair(2, 3)), tables.summary)
    overwrite_table(monitor.drift_report(table, table.pair(1, 2)), tables.summary)
    return weekly.read_summary(spark, tables.summary).select(*DRIFT_COLUMNS)


def transitions_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write two transition tables in a row; only the second remains, clustered by variable."""
    table = feature_table(spark, folder)
    tables = _start(spark, folder, "transitions", seed=False)
    weekly.write_transitions(monitor.transition_report(table, table.pair(2, 3)), tables.transitions)
    weekly.write_transitions(monitor.transition_report(table, table.pair(1, 2)), tables.transitions)
    return spark.read.parquet(tables.transitions).select(*TRANSITION_COLUMNS)


def history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history with one run's groups replaced (computed, not written)."""
    inputs = load_tables(spark, folder)
    table = inputs.feature_table()
    pair = table.pair(1, 2, as_of=AS_OF)
    (spec,) = monitor.drift_specs(table, [pair])
    run = monitor.drift_report(table, pair)
    return hist.merge_history(inputs.history, run, {pair.latest_version: spec.variables}).select(*DRIFT_COLUMNS)


def history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """History after a run, a newer run, its rerun and a partial rerun against another baseline."""
    table = feature_table(spark, folder)
    tables = _start(spark, folder, "history")
    runs = [
        (table.pair(1, 2, as_of=AS_OF), None),
        (table.pair(1, 2), None),
        (table.pair(1, 2), None),
        (table.pair(1, 3), ["hh_segment"]),
    ]
    for pair, variables in runs:
        rows = monitor.drift_report(table, pair, variables=variables)
        upsert_groups(rows, tables.history)
    return weekly.read_history(spark, tables.history)


def history_schema_evolution(spark: SparkSession, folder: str, note: str = "rerun after upstream fix") -> DataFrame:
    """Upsert a run carrying a new ``note`` column; older rows read it as null."""
    table = feature_table(spark, folder)
    tables = _start(spark, folder, "history")
    rows = monitor.drift_report(table, table.pair(1, 2)).withColumn("note", F.lit(note))
    upsert_groups(rows, tables.history)
    return weekly.read_history(spark, tables.history)


def weekly_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of the default pair: overwrite the summary, upsert the history, return the history."""
    table = feature_table(spark, folder)
    tables = _start(spark, folder, "weekly-drift")
    return weekly.weekly_drift(table, tables)


def weekly_transition_job(spark: SparkSession, folder: str) -> DataFrame:
    """Transitions of the default pair with estimated cardinality, written over the table."""
    table = feature_table(spark, folder)
    tables = _start(spark, folder, "weekly-transitions", seed=False)
    return weekly.weekly_transitions(table, tables.transitions, exact=False)


def weekly_monitor_run(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly run; row counts per table and variable afterwards."""
    table = feature_table(spark, folder)
    tables = _start(spark, folder, "weekly-run")
    return weekly.weekly_run(table, tables)


def weekly_run_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly runs stopped at different points, each completed by a restart, then a rerun.

    Stops covered: after the summary write, and after the history upsert (before
    the transitions). Every restart repeats the whole run with a new run time.
    """
    table = feature_table(spark, folder)
    tables = _start(spark, folder, "weekly-rerun")
    pair = table.pair(1, 2)
    # Stopped after the summary: history and transitions not yet written.
    overwrite_table(monitor.drift_report(table, pair), tables.summary)
    weekly.weekly_run(table, tables)
    # Stopped after the history upsert of a second attempt.
    weekly.write_drift(spark, monitor.drift_report(table, pair), tables)
    weekly.weekly_run(table, tables)
    return weekly.weekly_run(table, tables)


def weekly_run_named_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Two successive weeks on a new installation whose tables are all known by catalog name.

    The run gets a database of its own, which starts with the feature table and its log.
    Returns the rows stored per table, variable and latest version.
    """
    root = new_folder(spark, "named")
    database = root.rsplit("/", 1)[-1].replace("-", "_")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{root}'")
    for name in ("feature_snapshots", "feature_commits"):
        spark.catalog.createTable(f"{database}.{name}", path=table_path(folder, name), source="parquet")
    names = weekly.MonitorTables(f"{database}.drift_summary", f"{database}.drift_history", f"{database}.transitions")
    table = FeatureTable(spark.table(f"{database}.feature_snapshots"), spark.table(f"{database}.feature_commits"))
    weekly.weekly_run_by_name(table, names, 2, 3)
    weekly.weekly_run_by_name(table, names, 1, 2)

    def stored_rows(label: str, name: str) -> DataFrame:
        counts = spark.table(name).groupBy("variable", "latest_version").agg(F.count(F.lit(1)).alias("rows"))
        return counts.select(F.lit(label).alias("table_name"), "variable", "latest_version", "rows")

    found = stored_rows("summary", names.summary).unionByName(stored_rows("history", names.history))
    return found.unionByName(stored_rows("transitions", names.transitions))


def _stop_weekly_run(table: FeatureTable, start: DataFrame, tables: weekly.MonitorTables, stop_point: str) -> None:
    """Leave ``tables`` as a run of the default pair does that stops at ``stop_point``.

    ``start`` is the history before the run. Its write replaces one group's folder after
    another: the old one is deleted, then the new one renamed. A stop inside it leaves
    some groups new, one missing and the others old.
    """
    spark, pair = table.spark, table.pair(1, 2)
    overwrite_table(monitor.drift_report(table, pair), tables.summary)
    summary = weekly.read_summary(spark, tables.summary)
    if stop_point != "during_history":
        weekly.seed_history(start, tables.history)
        if stop_point == "after_history":
            upsert_groups(summary, tables.history)
        return
    variables = sorted(monitor.drift_variables(table, pair))
    half = len(variables) // 2
    missing = (F.col("latest_version") == pair.latest_version) & (F.col("variable") == variables[half])
    weekly.seed_history(start.where(~missing), tables.history)
    upsert_groups(summary.where(F.col("variable").isin(variables[:half])), tables.history)


def weekly_run_stopped_mid_write(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a weekly run at each point of its writes, run it again, and report the repaired tables.

    Every stop starts from the same finished run of an earlier baseline. Returns rows and
    their total count per stop point, table and variable.
    """
    table = feature_table(spark, folder)
    first = _start(spark, folder, "weekly-first")
    weekly.weekly_run(table, first, 1, 3)
    found = None
    for stop_point in ("after_summary", "during_history", "after_history"):
        tables = _start(spark, folder, stop_point.replace("_", "-"), seed=False)
        overwrite_table(spark.read.parquet(first.transitions), tables.transitions)
        _stop_weekly_run(table, weekly.read_history(spark, first.history), tables, stop_point)
        weekly.weekly_run(table, tables)
        for name, rows, total in (
            ("summary", weekly.read_summary(spark, tables.summary), "freq_previous"),
            ("history", weekly.read_history(spark, tables.history), "freq_previous"),
            ("transitions", spark.read.parquet(tables.transitions), "count"),
        ):
            counts = rows.groupBy("variable").agg(F.count(F.lit(1)).alias("rows"), F.sum(total).alias("total"))
            part = counts.select(F.lit(stop_point).alias("stop_point"), F.lit(name).alias("table_name"), "variable", "rows", "total")
            found = part if found is None else found.unionByName(part)
    return found


def drift_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute drift of every consecutive retained Monday pair and upsert it into the history."""
    table = feature_table(spark, folder)
    tables = _start(spark, folder, "backfill")
    rows = monitor.drift_report(table, table.consecutive_pairs())
    upsert_groups(rows, tables.history)
    return weekly.read_history(spark, tables.history)


def transition_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Transition matrices of every consecutive retained Monday pair in one grouped table."""
    table = feature_table(spark, folder)
    path = new_folder(spark, "transition-history")
    rows = monitor.transition_report(table, table.consecutive_pairs(), run_time=run_time_now())
    upsert_groups(rows, path)
    return read_grouped_table(spark, path, TRANSITION_COLUMNS)


def history_duplicate_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair a history appended twice by older runs, in place."""
    tables = _start(spark, folder, "repair")
    repaired = hist.repair_history(weekly.read_history(spark, tables.history))
    staging = f"{tables.history}.repaired"
    # The repaired rows are staged first: a table cannot be overwritten while read.
    upsert_groups(repaired, staging)
    upsert_groups(weekly.read_history(spark, staging), tables.history)
    return weekly.read_history(spark, tables.history)


def _repaired(spark: SparkSession, folder: str) -> DataFrame:
    return hist.repair_history(load_tables(spark, folder).history)


def latest_drift_per_variable(spark: SparkSession, folder: str) -> DataFrame:
    """Each variable's most recent stored drift group."""
    return hist.latest_per_variable(_repaired(spark, folder)).select(*DRIFT_COLUMNS)


def drift_trend_by_variable(spark: SparkSession, folder: str) -> DataFrame:
    """Week-by-week flagged categories and largest change per variable."""
    return hist.trend_by_variable(_repaired(spark, folder))


def persistent_drift_flags(spark: SparkSession, folder: str, min_weeks: int = 3) -> DataFrame:
    """Categories flagged in at least ``min_weeks`` consecutive stored weeks."""
    return hist.flag_streaks(_repaired(spark, folder), min_weeks)


def drift_alert_digest(spark: SparkSession, folder: str) -> DataFrame:
    """This week's flagged categories and how many preceding stored weeks flagged them too."""
    table = feature_table(spark, folder)
    pair = table.pair(1, 2)
    current = monitor.drift_report(table, pair).where(F.col("drift_flag") == SIGNIFICANT)
    past = _repaired(spark, folder).where(F.col("latest_week") < F.lit(pair.latest_week))
    return hist.flagged_weeks_before(current, past).select(
        "variable", "category", "pct_diff", "freq_latest", "freq_previous", "weeks_before"
    )
