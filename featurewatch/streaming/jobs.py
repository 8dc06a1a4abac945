"""Streaming monitors over feature rows read as a file stream.

Rows may arrive in any order and in any batches, late rows of old versions
included. Running per-version histograms are kept as Spark streaming state in
the checkpoint, so a restart resumes without losing or double-counting rows.
Each batch (update mode) carries only the counts it changed; ``foreachBatch``
folds them into a histogram table partitioned by version and recomputes the
drift of the pairs whose versions changed. Every write replaces whole groups,
so a batch replayed after a failure writes the same result again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewatch.functions.naming import monitored_names
from featurewatch.functions.text import qcol
from featurewatch.operators import drift
from featurewatch.operators.drift import DRIFT_COLUMNS, DriftSpec
from featurewatch.operators.history import bounded_broadcast
from featurewatch.plans import weekly
from featurewatch.settings import DEFAULT, MonitorSettings
from featurewatch.sinks.tables import add_batch, read_grouped_table, upsert_groups
from featurewatch.sources.tables import load_tables
from featurewatch.sources.versions import FeatureTable, SnapshotPair
from featurewatch.workspace import new_folder

SNAPSHOT_FILES = "feature_snapshots.parquet"


def snapshot_stream(spark: SparkSession, folder: str, pattern: str = SNAPSHOT_FILES,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Feature rows of the files in ``folder`` matching ``pattern``, read as a stream.

    A table stored as a folder of part files is streamed part by part.
    """
    if "*" not in pattern and path_status(spark, f"{folder}/{pattern}") == "folder":
        folder, pattern = f"{folder}/{pattern}", "*.parquet"
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def version_columns(commits: DataFrame, settings: MonitorSettings = DEFAULT) -> DataFrame:
    """``(version, variable)`` for each logged version's monitored columns (naming rules)."""
    from featurewatch.plans.jobs import naming_rule

    exploded = commits.select(F.col("version"), F.explode("schema_columns").alias("variable"))
    return exploded.where(naming_rule(F.col("variable"), settings)).distinct()


def category_counts(stream: DataFrame, commits: DataFrame, settings: MonitorSettings = DEFAULT) -> DataFrame:
    """Running ``(version, variable, category, freq)`` of a feature-row stream.

    Only logged versions count, each with its own monitored columns.
    """
    candidates = [c for c in stream.columns if c in set(monitored_names(stream.columns, None, settings))]
    long = drift.category_long(stream, [settings.version_column], candidates)
    allowed = bounded_broadcast(version_columns(commits, settings).withColumnRenamed("version", settings.version_column))
    return long.join(allowed, [settings.version_column, "variable"]).groupBy(
        settings.version_column, "variable", "category"
    ).agg(F.count(F.lit(1)).alias("freq"))


def run_to_end(query_df: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
               mode: str = "update") -> None:
    """Process everything available now, then stop; state and progress stay in ``checkpoint``."""
    query = (
        query_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


HISTOGRAM_KEYS = ["version", "variable", "category"]


def store_updates(updates: DataFrame, batch_id: int, path: str) -> list[int]:
    """Store the counts that one batch changed under its own id; return the versions they belong to.

    A replayed batch replaces only what it wrote itself, wherever it stopped before.
    """
    upsert_groups(updates.withColumn("batch_id", F.lit(batch_id)), path, keys=("batch_id",))
    return sorted(int(r[0]) for r in updates.select("version").distinct().collect())


def read_histograms(spark: SparkSession, path: str) -> DataFrame:
    """Current counts. Totals only grow, so the largest stored count of a category is its newest."""
    stored = spark.read.schema("version bigint, variable string, category string, freq bigint, batch_id bigint").parquet(path)
    return stored.groupBy(*HISTOGRAM_KEYS).agg(F.max("freq").alias("freq"))


def streaming_category_counts(spark: SparkSession, folder: str, pattern: str = SNAPSHOT_FILES,
                              work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Final per-version histograms of the monitored columns, maintained from the stream."""
    work = work or new_folder(spark, "stream-counts")
    commits = load_tables(spark, folder).commits
    counts = category_counts(snapshot_stream(spark, folder, pattern, max_files_per_trigger), commits)
    result = f"{work}/counts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            store_updates(batch, batch_id, result)
        finally:
            batch.unpersist()

    run_to_end(counts, f"{work}/checkpoint", on_batch)
    return read_histograms(spark, result)


def _pair_specs(table: FeatureTable, pairs: list[SnapshotPair], rows: dict[int, int]) -> list[DriftSpec]:
    specs = []
    for p in pairs:
        if p.latest_version in rows and p.previous_version in rows:
            names = monitored_names(table.schema_columns(p.latest_version), table.schema_columns(p.previous_version),
                                    table.settings)
            specs.append(DriftSpec(p, tuple(names), rows[p.latest_version], rows[p.previous_version]))
    return [s for s in specs if s.variables]


def calendar_pairs(table: FeatureTable) -> list[SnapshotPair]:
    """Consecutive refresh-day pairs of the commit log, whether or not they have rows yet."""
    days = table.calendar().orderBy("date").collect()
    return [SnapshotPair(int(b["version"]), int(a["version"]), b["date"], a["date"]) for a, b in zip(days, days[1:])]


def histogram_drift(hist: DataFrame, table: FeatureTable, pairs: list[SnapshotPair], run_time: dt.datetime,
                    threshold: float) -> DataFrame | None:
    """Drift of every pair whose two versions have rows, from complete per-version histograms."""
    v = table.settings.version_column
    versions = sorted({p.latest_version for p in pairs} | {p.previous_version for p in pairs})
    hist = hist.where(F.col(v).isin(versions))
    # Every row counts once per monitored column of its version, so any one
    # column's total is the version's row count.
    per_var = hist.groupBy(v, "variable").agg(F.sum("freq").alias("_rows"))
    rows = {int(r[0]): int(r[1]) for r in per_var.groupBy(v).agg(F.max("_rows")).collect()}
    specs = _pair_specs(table, pairs, rows)
    if not specs:
        return None
    counts = drift.wide_counts_from_histogram(hist, specs, v)
    return drift.drift_rows(counts, specs, threshold, run_time).select(*DRIFT_COLUMNS)


def _drift_stream(spark: SparkSession, folder: str, pattern: str, work: str,
                  emit: Callable[[DataFrame], None], max_files_per_trigger: int | None = None,
                  settings: MonitorSettings = DEFAULT) -> None:
    """Keep histograms current and emit the drift of every pair a batch touched."""
    commits = load_tables(spark, folder, settings).commits
    stream = snapshot_stream(spark, folder, pattern, max_files_per_trigger)
    # Only the commit log is consulted through this table: pairs and schema lists.
    table = FeatureTable(stream, commits, settings)
    pairs = calendar_pairs(table)
    run_time = drift.run_time_now()
    counts = category_counts(stream, commits, settings)
    histograms = f"{work}/histograms"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            touched = set(store_updates(batch, batch_id, histograms))
        finally:
            batch.unpersist()
        affected = [p for p in pairs if p.latest_version in touched or p.previous_version in touched]
        if affected:
            rows = histogram_drift(read_histograms(spark, histograms), table, affected, run_time, settings.threshold)
            if rows is not None:
                emit(rows)

    run_to_end(counts, f"{work}/checkpoint", on_batch)


def streaming_drift_by_version(spark: SparkSession, folder: str, pattern: str = SNAPSHOT_FILES,
                               work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drift of each consecutive Monday pair, revised as rows of either version arrive."""
    work = work or new_folder(spark, "stream-drift")
    result = f"{work}/drift"
    _drift_stream(spark, folder, pattern, work, lambda rows: upsert_groups(rows, result, keys=("latest_version",)),
                  max_files_per_trigger)
    return read_grouped_table(spark, result, DRIFT_COLUMNS, keys=("latest_version",))


def streaming_history_upsert(spark: SparkSession, folder: str, pattern: str = SNAPSHOT_FILES,
                             work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored drift history kept current from the stream, one group per pair and variable."""
    work = work or new_folder(spark, "stream-history")
    history = f"{work}/history"
    # A history is complete once the stream has started; before that it may be half seeded.
    if not path_status(spark, f"{work}/checkpoint"):
        weekly.seed_history(load_tables(spark, folder).history, history)
    _drift_stream(spark, folder, pattern, work, lambda rows: upsert_groups(rows, history), max_files_per_trigger)
    return weekly.read_history(spark, history)


def quality_reasons(stream: DataFrame, commits: DataFrame, key: str = "customer_id", late_hours: int = 24) -> DataFrame:
    """Tag each row with the first matching problem, or null for a good row."""
    log = bounded_broadcast(commits.select("version", F.col("committed_at").alias("_committed_at")))
    tagged = stream.join(log, "version", "left")
    late = F.col("updated_at") > F.col("_committed_at") + F.expr(f"INTERVAL {int(late_hours)} HOURS")
    reason = (
        F.when(qcol(key).isNull(), F.lit("null_key"))
        .when(F.col("updated_at").isNull(), F.lit("null_updated"))
        .when(late, F.lit("late"))
        .when(F.col("_committed_at").isNull(), F.lit("unlogged"))
    )
    return tagged.withColumn("reason", reason).drop("_committed_at")


def streaming_quality_quarantine(spark: SparkSession, folder: str, pattern: str = SNAPSHOT_FILES,
                                 work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Route bad rows to a quarantine with a reason; count them per version and reason."""
    work = work or new_folder(spark, "stream-quarantine")
    commits = load_tables(spark, folder).commits
    tagged = quality_reasons(snapshot_stream(spark, folder, pattern, max_files_per_trigger), commits)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Writing each batch under its own id makes a replayed batch replace itself.
        stamped = batch.withColumn("batch_id", F.lit(batch_id))
        add_batch(stamped.where(F.col("reason").isNotNull()), f"{work}/quarantine")
        add_batch(stamped.where(F.col("reason").isNull()).drop("reason"), f"{work}/good")

    run_to_end(tagged, f"{work}/checkpoint", on_batch, mode="append")
    quarantined = spark.read.schema(tagged.schema).parquet(f"{work}/quarantine")
    return quarantined.groupBy(F.col("version").cast("bigint").alias("version"), "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def path_status(spark: SparkSession, path: str) -> str | None:
    """``folder``, ``file``, or nothing if the path does not exist. Other storage errors are raised."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place):
        return None
    return "folder" if files.getFileStatus(place).isDirectory() else "file"
