"""Streamed transition matrices equal those of all rows, however the rows arrive."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from featurewatch.plans import history_jobs
from featurewatch.streaming import transitions
from tests.conftest import as_multiset

PATTERN = "part-*.parquet"


def report(df):
    columns = [c for c in df.columns if c != "created_at"]
    return as_multiset(df.select(*columns).collect(), columns)


@pytest.fixture(scope="module")
def arrivals(spark, data_dir, tmp_path_factory):
    """The smallest tables with shuffled snapshot rows in four files, not yet delivered."""
    source, staging = f"{data_dir}/sf0.001", tmp_path_factory.mktemp("rows") / "staged"
    rows = spark.read.parquet(f"{source}/feature_snapshots.parquet")
    rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(4))).repartition(4, "_part").drop("_part").write.parquet(str(staging))
    return source, sorted(staging.glob("part-*")), report(history_jobs.transition_history_backfill(spark, source))


def deliver(source, folder: Path, files):
    # Only the bytes: a copied read-only file could not be delivered again.
    shutil.copyfile(f"{source}/feature_commits.parquet", folder / "feature_commits.parquet")
    for file in files:
        shutil.copyfile(file, folder / file.name)


def test_late_rows_and_restarts(spark, arrivals, tmp_path):
    source, files, expected = arrivals
    folder, work = tmp_path / "in", str(tmp_path / "work")
    folder.mkdir()
    deliver(source, folder, files[2:])
    transitions.streaming_transition_matrix(spark, str(folder), PATTERN, work, max_files_per_trigger=1)
    deliver(source, folder, files[:2])
    assert report(transitions.streaming_transition_matrix(spark, str(folder), PATTERN, work, max_files_per_trigger=1)) == expected
    assert report(transitions.streaming_transition_matrix(spark, str(folder), PATTERN, work)) == expected


def test_a_batch_stopped_between_its_writes_is_repeated(spark, arrivals, tmp_path, monkeypatch):
    source, files, expected = arrivals
    folder, work = tmp_path / "in", str(tmp_path / "work")
    folder.mkdir()
    deliver(source, folder, files)
    write, calls = transitions.upsert_groups, []

    def stopping(df, path, keys):
        calls.append(path)
        if len(calls) == 6:
            raise RuntimeError("stopped for the test")
        write(df, path, keys)

    monkeypatch.setattr(transitions, "upsert_groups", stopping)
    with pytest.raises(Exception, match="stopped for the test"):
        transitions.streaming_transition_matrix(spark, str(folder), PATTERN, work, max_files_per_trigger=2)
    assert report(transitions.streaming_transition_matrix(spark, str(folder), PATTERN, work, max_files_per_trigger=2)) == expected


def test_no_batch_is_held_in_memory(spark, arrivals, tmp_path, monkeypatch):
    source, files, expected = arrivals
    folder, work = tmp_path / "in", str(tmp_path / "work")
    folder.mkdir()
    deliver(source, folder, files)
    write, cached, before = transitions.upsert_groups, [], spark.sparkContext._jsc.getPersistentRDDs().size()

    def watched(df, path, keys):
        cached.append(spark.sparkContext._jsc.getPersistentRDDs().size())
        write(df, path, keys)

    monkeypatch.setattr(transitions, "upsert_groups", watched)
    assert report(transitions.streaming_transition_matrix(spark, str(folder), PATTERN, work)) == expected
    assert max(cached) <= before
