"""Stored tables: overwrite, group upsert, schema evolution and repair."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from featurewatch.operators import history
from featurewatch.operators.drift import DRIFT_SCHEMA
from featurewatch.plans import weekly
from featurewatch.sinks.tables import upsert_groups


def drift_rows(spark, rows):
    """Made-up drift rows: (category, freq_latest, variable, latest_version, run hour)."""
    full = [
        (c, f, 0, 1.0, 0.0, f, 1.0, "No Significant Change", var, v, v - 1, dt.date(2024, 1, 1),
         dt.date(2023, 12, 25), dt.datetime(2024, 1, 1, h))
        for c, f, var, v, h in rows
    ]
    return spark.createDataFrame(full, DRIFT_SCHEMA)


def test_merge_replaces_whole_groups(spark):
    stored = drift_rows(spark, [("a", 1, "x", 1, 0), ("b", 1, "x", 1, 0), ("a", 1, "y", 1, 0), ("a", 1, "x", 2, 0)])
    run = drift_rows(spark, [("c", 5, "x", 1, 9)])
    got = sorted((r.variable, r.latest_version, r.category) for r in history.merge_history(stored, run).collect())
    assert got == [("x", 1, "c"), ("x", 2, "a"), ("y", 1, "a")]


def test_upsert_is_idempotent_and_creates_the_table(spark):
    path = tempfile.mkdtemp(prefix="hist-") + "/history"
    upsert_groups(drift_rows(spark, [("a", 1, "x", 1, 0), ("a", 1, "y", 1, 0)]), path)
    run = drift_rows(spark, [("b", 2, "x", 1, 5)])
    upsert_groups(run, path)
    upsert_groups(run, path)
    got = sorted((r.variable, r.latest_version, r.category) for r in weekly.read_history(spark, path).collect())
    assert got == [("x", 1, "b"), ("y", 1, "a")]
    assert weekly.read_history(spark, path).schema.simpleString() == "struct<" + ",".join(
        f"{f.name}:{f.dataType.simpleString()}" for f in spark.createDataFrame([], DRIFT_SCHEMA).schema.fields
    ) + ">"


def test_new_column_is_null_on_older_groups(spark):
    path = tempfile.mkdtemp(prefix="hist-") + "/history"
    upsert_groups(drift_rows(spark, [("a", 1, "x", 1, 0)]), path)
    upsert_groups(drift_rows(spark, [("a", 1, "y", 1, 0)]).withColumn("note", F.lit("n")), path)
    got = {r.variable: r.note for r in weekly.read_history(spark, path).collect()}
    assert got == {"x": None, "y": "n"}
    assert weekly.read_history(spark, path).columns[-1] == "note"


def test_repair_keeps_one_copy_of_the_newest_run(spark):
    stored = drift_rows(spark, [("a", 1, "x", 1, 0), ("a", 1, "x", 1, 3), ("a", 1, "x", 1, 3), ("b", 2, "x", 1, 3),
                                ("a", 1, "y", 1, 1)])
    got = sorted((r.variable, r.category, r.run_timestamp.hour) for r in history.repair_history(stored).collect())
    assert got == [("x", "a", 3), ("x", "b", 3), ("y", "a", 1)]


def test_flag_streaks_need_consecutive_weeks(spark):
    weeks = [dt.date(2024, 1, 1) + dt.timedelta(weeks=i) for i in range(6)]
    flagged = [True, True, True, False, True, True]
    rows = [
        ("a", 1, 0, 1.0, 0.0, 1, 9.0, "Significant Change" if f else "No Significant Change", "x", i, i - 1, w, w,
         dt.datetime(2024, 1, 1))
        for i, (w, f) in enumerate(zip(weeks, flagged))
    ]
    streaks = history.flag_streaks(spark.createDataFrame(rows, DRIFT_SCHEMA), 3).collect()
    assert [(r.first_week, r.last_week, r.weeks) for r in streaks] == [(weeks[0], weeks[2], 3)]
