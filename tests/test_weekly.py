"""The weekly run: one run time, checks before writes, and reruns equal to one run."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from featurewatch.plans import history_jobs, jobs, monitor, weekly
from featurewatch.sources.tables import load_tables
from tests.builders import feature_table, mondays
from tests.conftest import as_multiset


def test_rerun_equals_one_run(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    once = history_jobs.weekly_monitor_run(spark, folder)
    again = history_jobs.weekly_run_rerun(spark, folder)
    cols = ["table_name", "variable", "rows"]
    assert as_multiset(again.collect(), cols) == as_multiset(once.collect(), cols)


def test_run_repairs_every_stop_point(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    cols = ["table_name", "variable", "rows", "total"]
    found = history_jobs.weekly_run_stopped_mid_write(spark, folder).collect()
    tables = history_jobs._start(spark, folder, "weekly-whole")
    table = jobs.feature_table(spark, folder)
    weekly.weekly_run(table, tables, 1, 3)
    weekly.weekly_run(table, tables)
    totals = {
        "summary": (weekly.read_summary(spark, tables.summary), "freq_previous"),
        "history": (weekly.read_history(spark, tables.history), "freq_previous"),
        "transitions": (spark.read.parquet(tables.transitions), "count"),
    }
    never_stopped = [
        {"table_name": name, **row.asDict()}
        for name, (rows, total) in totals.items()
        for row in rows.groupBy("variable").agg(F.count("*").alias("rows"), F.sum(total).alias("total")).collect()
    ]
    for stop_point in ("after_summary", "during_history", "after_history"):
        got = [row for row in found if row.stop_point == stop_point]
        assert as_multiset(got, cols) == as_multiset(never_stopped, cols)


def test_results_are_read_by_name(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = history_jobs.weekly_run_named_tables(spark, folder).collect()
    versions = {name: {r.latest_version for r in found if r.table_name == name} for name in ("summary", "history", "transitions")}
    table = jobs.feature_table(spark, folder)
    newest, before = table.pair(1, 2).latest_version, table.pair(2, 3).latest_version
    assert versions == {"summary": {newest}, "history": {newest, before}, "transitions": {newest}}
    for rank, version in ((1, newest), (2, before)):
        drift = monitor.drift_report(table, table.pair(rank, rank + 1)).groupBy("variable").count().collect()
        assert {r.variable: r["count"] for r in drift} == {
            r.variable: r.rows for r in found if r.table_name == "history" and r.latest_version == version
        }


def test_summary_and_history_share_the_run_time(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    table = jobs.feature_table(spark, folder)
    tables = weekly.MonitorTables.under(tempfile.mkdtemp(prefix="weekly-"))
    weekly.seed_history(load_tables(spark, folder).history, tables.history)
    weekly.weekly_run(table, tables)
    pair = table.pair(1, 2)
    summary_times = {r[0] for r in weekly.read_summary(spark, tables.summary).select("run_timestamp").distinct().collect()}
    history_times = {
        r[0] for r in weekly.read_history(spark, tables.history)
        .where(F.col("latest_version") == pair.latest_version).select("run_timestamp").distinct().collect()
    }
    assert len(summary_times) == 1 and summary_times == history_times


def test_nothing_written_when_no_column_qualifies(spark):
    rows = [(i, "same") for i in range(10)]
    table = feature_table(spark, "customer_id bigint, ind_x string", {1: rows, 2: rows}, mondays(1, 2))
    root = tempfile.mkdtemp(prefix="weekly-")
    tables = weekly.MonitorTables.under(root)
    with pytest.raises(RuntimeError):
        weekly.weekly_run(table, tables)
    import os

    assert os.listdir(root) == []
