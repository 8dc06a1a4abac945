"""Streaming monitors: the final state does not depend on batching, order or restarts."""

from __future__ import annotations

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from featurewatch.operators import drift
from featurewatch.plans import history_jobs, jobs
from featurewatch.streaming import jobs as streaming
from tests.conftest import as_multiset

PATTERN = "part-*.parquet"


@pytest.fixture(scope="module")
def arrivals(spark, data_dir):
    """The sf0.01 tables with snapshot rows split into shuffled files, delivered in two waves."""
    source = f"{data_dir}/sf0.01"
    root = tempfile.mkdtemp(prefix="arrivals-")
    for name in ("feature_commits", "drift_history"):
        shutil.copy(f"{source}/{name}.parquet", f"{root}/{name}.parquet")
    staging = f"{root}/staging"
    rows = spark.read.parquet(f"{source}/feature_snapshots.parquet")
    rows.orderBy(F.xxhash64(*rows.columns)).repartition(6).write.parquet(staging)
    files = sorted(p for p in __import__("os").listdir(staging) if p.startswith("part-"))
    return root, staging, files, source


def deliver(root, staging, files):
    for name in files:
        shutil.copy(f"{staging}/{name}", f"{root}/{name}")


def test_counts_survive_restart_and_late_files(spark, arrivals):
    root, staging, files, source = arrivals
    work = tempfile.mkdtemp(prefix="stream-")
    deliver(root, staging, files[:3])
    streaming.streaming_category_counts(spark, root, PATTERN, work=work, max_files_per_trigger=1)
    deliver(root, staging, files[3:])
    got = streaming.streaming_category_counts(spark, root, PATTERN, work=work, max_files_per_trigger=1)
    again = streaming.streaming_category_counts(spark, root, PATTERN, work=work, max_files_per_trigger=1)
    table = jobs.feature_table(spark, source)
    versions = sorted(table.retained_versions())
    columns = [c for c in table.snapshots.columns if c.startswith(("hh_", "ind_"))
               and not c.endswith(("_value", "_scr"))]
    batch = drift.histogram(table.snapshots, columns).join(
        streaming.version_columns(table.commits), ["version", "variable"]
    ).where(F.col("version").isin(versions))
    cols = ["version", "variable", "category", "freq"]
    expected = as_multiset(batch.select(*cols).collect(), cols)
    assert as_multiset(got.collect(), cols) == expected
    assert as_multiset(again.collect(), cols) == expected


def test_streamed_drift_equals_batch_drift_of_all_pairs(spark, arrivals):
    root, staging, files, source = arrivals
    deliver(root, staging, files)
    got = streaming.streaming_drift_by_version(spark, root, PATTERN, max_files_per_trigger=2)
    expected = jobs.drift_all_monday_pairs(spark, source)
    cols = [c for c in expected.columns if c != "run_timestamp"]
    assert as_multiset(got.select(*cols).collect(), cols) == as_multiset(expected.select(*cols).collect(), cols)


def test_streamed_history_equals_backfill(spark, arrivals):
    root, staging, files, source = arrivals
    deliver(root, staging, files)
    got = streaming.streaming_history_upsert(spark, root, PATTERN, max_files_per_trigger=2)
    expected = history_jobs.drift_history_backfill(spark, source)
    cols = [c for c in expected.columns if c != "run_timestamp"]
    assert as_multiset(got.select(*cols).collect(), cols) == as_multiset(expected.select(*cols).collect(), cols)


def test_quarantine_counts_each_bad_row_once(spark, arrivals):
    root, staging, files, source = arrivals
    deliver(root, staging, files)
    work = tempfile.mkdtemp(prefix="stream-")
    streaming.streaming_quality_quarantine(spark, root, PATTERN, work=work, max_files_per_trigger=2)
    got = streaming.streaming_quality_quarantine(spark, root, PATTERN, work=work, max_files_per_trigger=2)
    rows = spark.read.parquet(f"{source}/feature_snapshots.parquet")
    tagged = streaming.quality_reasons(rows, spark.read.parquet(f"{source}/feature_commits.parquet"))
    expected = tagged.where(F.col("reason").isNotNull()).groupBy("version", "reason").agg(
        F.count(F.lit(1)).alias("rows"))
    cols = ["version", "reason", "rows"]
    assert as_multiset(got.collect(), cols) == as_multiset(expected.collect(), cols)
    assert sum(r.rows for r in got.collect()) > 0


def test_a_half_written_batch_is_replaced_by_its_replay(spark, tmp_path):
    path = str(tmp_path / "counts")
    schema = "version bigint, variable string, category string, freq bigint"
    first = spark.createDataFrame([(1, "a", "x", 2), (1, "a", "y", 1)], schema)
    second = spark.createDataFrame([(1, "a", "x", 5), (2, "a", "x", 1)], schema)
    streaming.store_updates(first, 0, path)
    streaming.store_updates(second.limit(1), 1, path)
    assert streaming.store_updates(second, 1, path) == [1, 2]
    found = sorted(tuple(r) for r in streaming.read_histograms(spark, path).collect())
    assert found == [(1, "a", "x", 5), (1, "a", "y", 1), (2, "a", "x", 1)]


def test_a_table_stored_as_a_folder_streams_alike(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    for name in ("feature_commits", "feature_snapshots", "drift_history"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    one, many = (streaming.streaming_category_counts(spark, folder) for folder in (source, str(tmp_path)))
    assert sorted(map(repr, one.collect())) == sorted(map(repr, many.collect()))
