"""The classic entry points give the same results as the operators they delegate to."""

from __future__ import annotations

import tempfile

from featurewatch import api
from featurewatch.plans import jobs, monitor, weekly
from tests.conftest import as_multiset


def test_classic_entry_points(spark, data_dir):
    table = jobs.feature_table(spark, f"{data_dir}/sf0.01")
    latest, previous = api.get_monday_snapshots(table)
    cols = api.select_monitor_columns(api.load_snapshot(table, latest["version"]))
    assert "hh_segment" in cols and "ind_spend_value" not in cols and "customer_id" not in cols
    drift = api.compute_drift_summary(table, cols + ["not_a_column"])
    expected = monitor.drift_report(table, table.pair(1, 2))
    names = [c for c in expected.columns if c != "run_timestamp"]
    assert as_multiset(drift.select(*names).collect(), names) == as_multiset(expected.select(*names).collect(), names)
    crosstab = api.compute_crosstab(table)
    tables = weekly.MonitorTables.under(tempfile.mkdtemp(prefix="api-"))
    api.save_drift_results(spark, drift, tables)
    api.save_crosstab(crosstab, tables.transitions)
    assert weekly.read_history(spark, tables.history).count() == drift.count()
    assert spark.read.parquet(tables.transitions).count() == crosstab.count()
    assert previous["version"] < latest["version"]
