"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file is named for the job it describes and reads the input tables as views
named ``feature_commits``, ``feature_snapshots`` and ``drift_history``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


# Jobs whose stored result is, row for row, what another file computes.
SAME_AS = {
    "summary_overwrite": "drift_summary",
    "transitions_overwrite": "transition_matrix",
    "streaming_drift_by_version": "drift_all_monday_pairs",
    "streaming_history_upsert": "drift_history_backfill",
    "streaming_transition_matrix": "transition_history_backfill",
    "weekly_run_rerun": "weekly_monitor_run",
    "weekly_transition_job": "transition_matrix",
}


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL."""
    files = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
    return {**files, **{job: files[source] for job, source in SAME_AS.items()}}
