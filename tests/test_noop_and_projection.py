"""The no-op check against DuckDB multiset differences, and the share projection against plain arithmetic."""

from __future__ import annotations

import duckdb

from featurewatch.operators import reports
from featurewatch.plans import audit_jobs, monitor
from featurewatch.operators.transitions import TransitionSpec
from tests.builders import feature_table, mondays


def test_noop_check_matches_multiset_difference(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for name in ("feature_commits", "feature_snapshots"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    schemas = dict(con.execute("SELECT version, schema_columns FROM feature_commits").fetchall())
    retained = sorted(v for (v,) in con.execute("SELECT DISTINCT version FROM feature_snapshots").fetchall())
    got = {r.version: r for r in audit_jobs.noop_version_check(spark, folder).collect()}
    ops = dict(con.execute(
        "SELECT version, operation FROM feature_commits WHERE operation IN ('OPTIMIZE', 'ADD COLUMNS', 'DROP COLUMNS')"
    ).fetchall())
    expected_versions = {v for v in ops if v in retained}
    assert set(got) == expected_versions
    for v in expected_versions:
        base = max(b for b in retained if b < v)
        cols = ", ".join(f'"{c}"' for c in schemas[v] if c in schemas[base])
        diff = con.execute(
            f"SELECT count(*) FROM ((SELECT {cols} FROM feature_snapshots WHERE version = {v} EXCEPT ALL "
            f"SELECT {cols} FROM feature_snapshots WHERE version = {base}) UNION ALL "
            f"(SELECT {cols} FROM feature_snapshots WHERE version = {base} EXCEPT ALL "
            f"SELECT {cols} FROM feature_snapshots WHERE version = {v}))"
        ).fetchone()[0]
        assert got[v].base_version == base
        assert got[v].same == (diff == 0)


def test_share_projection_matches_the_recurrence(spark):
    # Made-up segment codes for a handful of customers.
    prev = [(1, "a"), (2, "a"), (3, "b"), (4, "b"), (5, None)]
    latest = [(1, "a"), (2, "b"), (3, "b"), (4, "c"), (6, "a")]
    table = feature_table(spark, "customer_id bigint, hh_x string", {1: prev, 2: latest}, mondays(1, 2))
    pair = table.pair(1, 2)
    counts, _ = monitor.transition_counts(table, pair, specs=[TransitionSpec(pair, ("hh_x",))])
    got = {(r.step, r.state): r.share for r in reports.share_projection(counts, steps=4).collect()}
    c = {}
    for r in counts.collect():
        key = (r.previous_value or "(none)", r.latest_value or "(none)")
        c[key] = c.get(key, 0) + r["count"]
    states = sorted({s for k in c for s in k})
    out = {i: sum(n for (a, _), n in c.items() if a == i) for i in states}
    rate = {(i, j): (c.get((i, j), 0) / out[i] if out[i] else float(i == j)) for i in states for j in states}
    total = sum(c.values())
    s = {j: sum(n for (_, b), n in c.items() if b == j) / total for j in states}
    for step in range(5):
        for j in states:
            assert abs(got[(step, j)] - 100 * s[j]) < 1e-9
        s = {j: sum(s[i] * rate[(i, j)] for i in states) for j in states}
