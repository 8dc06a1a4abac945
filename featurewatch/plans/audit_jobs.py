"""Audit jobs over the feature table and its commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewatch.functions.text import qcol
from featurewatch.operators import audits
from featurewatch.operators.history import bounded_broadcast
from featurewatch.plans.jobs import feature_table
from featurewatch.sinks.tables import overwrite_table, upsert_groups
from featurewatch.sources.tables import load_tables
from featurewatch.workspace import new_folder

MAINTENANCE = ("OPTIMIZE", "ADD COLUMNS", "DROP COLUMNS")


def snapshot_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct customers and keyless rows of every version with rows."""
    table = feature_table(spark, folder)
    pop = audits.version_population(table.snapshots, table.settings.key)
    log = bounded_broadcast(table.commits.select("version", "committed_at"))
    return pop.join(log, "version", "left").select("version", "committed_at", "rows", "customers", "null_keys")


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers and exact rows per version; small versions exact."""
    table = feature_table(spark, folder)
    return audits.approx_distinct_keys(table.snapshots, table.settings.key)


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with several rows in a version, and how many of those rows differ."""
    table = feature_table(spark, folder)
    return audits.duplicate_keys(table.snapshots, table.settings.key)


def entity_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Customers in both default Monday versions, in one only, and keyless rows."""
    table = feature_table(spark, folder)
    pair = table.pair(1, 2)
    table.require_rows([pair.latest_version, pair.previous_version])
    return audits.entity_turnover(table.snapshots, table.settings.key, pair.latest_version, pair.previous_version)


def version_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Customers joining, leaving and staying for each version against the previous one with rows."""
    table = feature_table(spark, folder)
    versions = sorted(table.retained_versions())
    bases = dict(zip(versions[1:], versions[:-1]))
    return audits.version_turnover(table.snapshots, table.settings.key, bases)


def late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows changed after their version's commit, or without a change time."""
    table = feature_table(spark, folder)
    return audits.late_rows(table.snapshots, table.commits)


def household_attribute_conflicts(spark: SparkSession, folder: str, group: str = "household_id") -> DataFrame:
    """Households whose members disagree on a household attribute in the latest Monday version."""
    table = feature_table(spark, folder)
    pair = table.pair(1, 2)
    data = table.read(pair.latest_version)
    columns = [c for c in table.schema_columns(pair.latest_version) if c.startswith("hh_")]
    return audits.attribute_conflicts(data, group, table.settings.key, columns).select(
        qcol(group), "variable", "distinct_values", "members"
    )


def snapshot_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Key checks of the default pair; quarantines keyless and repeated-key rows.

    Fails before anything is written when a version has no rows or lacks the key.
    """
    table = feature_table(spark, folder)
    pair = table.pair(1, 2)
    versions = [pair.latest_version, pair.previous_version]
    key = table.settings.key
    table.require_rows(versions)
    for v in versions:
        if key not in table.schema_columns(v):
            raise ValueError(f"version {v} lacks the key column {key!r}")
    rows = table.rows(versions)
    quarantine = new_folder(spark, "quarantine")
    upsert_groups(audits.key_quarantine(rows, key), quarantine, keys=("version",))
    checks = audits.key_problems(rows, key)
    absent = {v: sum(1 for c in table.schema_columns(v) if c not in set(table.snapshots.columns)) for v in versions}
    absent_col = F.element_at(F.create_map(*[x for v, n in absent.items() for x in (F.lit(v), F.lit(n))]), F.col("version"))
    wide = checks.withColumn("absent_columns", absent_col.cast("bigint"))
    names = ["rows", "null_key", "duplicate_key_rows", "repeated_rows", "absent_columns"]
    return wide.unpivot(["version"], names, "check", "value")


def snapshot_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version without exact repeated rows; report what was removed."""
    table = feature_table(spark, folder)
    path = new_folder(spark, "deduplicated")
    before = table.snapshots.groupBy("version").agg(F.count(F.lit(1)).cast("bigint").alias("rows_before"))
    # Clustered rather than partitioned, so the stored table keeps its columns' order and types.
    overwrite_table(audits.without_repeats(table.snapshots), path)
    after = spark.read.parquet(path).groupBy("version").agg(F.count(F.lit(1)).cast("bigint").alias("rows_after"))
    return before.join(after, "version", "left").select(
        F.col("version").cast("bigint"), "rows_before", "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("removed"),
    )


def snapshot_version_folders(spark: SparkSession, folder: str) -> DataFrame:
    """One folder per version with rows, holding only that version's own columns."""
    table = feature_table(spark, folder)
    root = new_folder(spark, "versions")
    versions = sorted(table.retained_versions())
    by_schema: dict[tuple[str, ...], list[int]] = {}
    for v in versions:
        by_schema.setdefault(tuple(table.schema_columns(v)), []).append(v)
    # One write per distinct schema; each version lands in its own folder.
    for columns, group in by_schema.items():
        data = table.rows(group).select(*[qcol(c) for c in columns], "version")
        upsert_groups(data, root, keys=("version",))
    counts = spark.read.parquet(root).groupBy("version").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    layout = table.commits.select(F.col("version").cast("bigint"), F.col("schema_columns").alias("columns"))
    return counts.join(bounded_broadcast(layout), "version").select("version", "rows", "columns")


def noop_version_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether maintenance and column-change commits left the rows as they were."""
    table = feature_table(spark, folder)
    retained = sorted(table.retained_versions())
    ops = {
        int(r["version"]): r["operation"]
        for r in table.commits.where(F.col("operation").isin(list(MAINTENANCE))).select("version", "operation").collect()
    }
    counts = table.row_counts(retained)
    parts = []
    for v in sorted(ops):
        if v not in counts:
            continue
        lower = [r for r in retained if r < v]
        base = lower[-1] if lower else None
        if base is None:
            same = F.lit(None).cast("boolean")
            part = spark.range(1).select(F.lit(same).alias("same"))
        else:
            base_cols = set(table.schema_columns(base))
            cols = [c for c in table.schema_columns(v) if c in base_cols and c != "version"]
            part = audits.same_rows(table.snapshots, v, base, cols).toDF("same")
        parts.append(part.select(
            F.lit(v).cast("bigint").alias("version"), F.lit(ops[v]).alias("operation"),
            F.lit(base).cast("bigint").alias("base_version"), F.lit(counts[v]).cast("bigint").alias("rows"), "same",
        ))
    out = spark.createDataFrame([], "version bigint, operation string, base_version bigint, rows bigint, same boolean")
    for p in parts:
        out = out.unionByName(p)
    return out


def commit_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Commit-log anomalies that break version picking."""
    inputs = load_tables(spark, folder)
    return audits.commit_issues(inputs.commits, inputs.snapshots.select("version"))


def missing_monday_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks whose Monday has no commit."""
    return audits.missing_weeks(load_tables(spark, folder).commits)


def schema_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Columns added or dropped, version by version."""
    return audits.schema_changes(load_tables(spark, folder).commits)
