"""Drift and transition reports of a feature table for one or many version pairs.

Column choice comes from the commit log's schema lists, so a column a version
does not have is skipped rather than reported as all null.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from featurewatch.functions.naming import monitored_names, shared_names
from featurewatch.operators import cardinality, drift, transitions
from featurewatch.operators.drift import DRIFT_COLUMNS, DriftSpec
from featurewatch.operators.transitions import TRANSITION_COLUMNS, TransitionSpec
from featurewatch.settings import MonitorSettings
from featurewatch.sources.versions import FeatureTable, SnapshotPair


def drift_variables(table: FeatureTable, pair: SnapshotPair, settings: MonitorSettings | None = None) -> list[str]:
    """Monitored columns of a pair: the latest schema's features also in the previous schema."""
    settings = settings or table.settings
    return monitored_names(
        table.schema_columns(pair.latest_version), table.schema_columns(pair.previous_version), settings
    )


def drift_specs(
    table: FeatureTable,
    pairs: Sequence[SnapshotPair],
    variables: Sequence[str] | None = None,
    settings: MonitorSettings | None = None,
) -> list[DriftSpec]:
    """Variables and row counts of each pair; every version must have rows.

    Requested variables are reported whenever both versions have them; the naming
    rules only choose the columns when none are requested.
    """
    counts = table.require_rows(sorted({p.latest_version for p in pairs} | {p.previous_version for p in pairs}))
    specs = []
    for p in pairs:
        if variables is None:
            names = drift_variables(table, p, settings)
        else:
            both = set(table.schema_columns(p.latest_version)) & set(table.schema_columns(p.previous_version))
            names = [n for n in dict.fromkeys(variables) if n in both]
        specs.append(DriftSpec(p, tuple(names), counts[p.latest_version], counts[p.previous_version]))
    return specs


def drift_report(
    table: FeatureTable,
    pairs: SnapshotPair | Sequence[SnapshotPair],
    threshold: float | None = None,
    run_time: dt.datetime | None = None,
    variables: Sequence[str] | None = None,
    settings: MonitorSettings | None = None,
) -> DataFrame:
    """Drift rows of one or many pairs, with one run time for all of them."""
    settings = settings or table.settings
    pairs = [pairs] if isinstance(pairs, SnapshotPair) else list(pairs)
    specs = drift_specs(table, pairs, variables, settings)
    if not any(s.variables for s in specs):
        raise RuntimeError("no monitored column is present in both versions")
    threshold = settings.threshold if threshold is None else threshold
    return drift.drift_for_pairs(
        table.snapshots, specs, threshold, run_time or drift.run_time_now(), settings.version_column
    ).select(*DRIFT_COLUMNS)


def transition_specs(
    table: FeatureTable,
    pairs: Sequence[SnapshotPair],
    exact: bool = True,
    settings: MonitorSettings | None = None,
) -> list[TransitionSpec]:
    """Categorical columns of each pair, from per-side distinct counts."""
    settings = settings or table.settings
    table.require_rows(sorted({p.latest_version for p in pairs} | {p.previous_version for p in pairs}))
    requests = [
        (
            p.latest_version,
            p.previous_version,
            shared_names(table.schema_columns(p.latest_version), table.schema_columns(p.previous_version), settings),
        )
        for p in pairs
    ]
    chosen = cardinality.categorical_by_version(
        table.snapshots,
        requests,
        settings.min_cardinality,
        settings.max_cardinality,
        settings.version_column,
        exact=exact,
        rsd=settings.sketch_rsd,
    )
    return [TransitionSpec(p, tuple(sorted(c))) for p, c in zip(pairs, chosen)]


def require_transition_columns(specs: Sequence[TransitionSpec]) -> list[TransitionSpec]:
    """The specs that have columns; ``RuntimeError`` when none has any."""
    kept = [s for s in specs if s.variables]
    if not kept:
        raise RuntimeError("no column matched the cardinality bounds")
    return kept


def transition_counts(
    table: FeatureTable, pairs: SnapshotPair | Sequence[SnapshotPair], exact: bool = True, specs=None
) -> tuple[DataFrame, list[TransitionSpec]]:
    """``(pair, variable, previous_value, latest_value, count)`` and the specs used."""
    pairs = [pairs] if isinstance(pairs, SnapshotPair) else list(pairs)
    specs = require_transition_columns(specs or transition_specs(table, pairs, exact))
    settings = table.settings
    counts = transitions.transition_counts(table.snapshots, specs, settings.key, settings.version_column)
    return counts, specs


def transition_report(
    table: FeatureTable,
    pairs: SnapshotPair | Sequence[SnapshotPair],
    exact: bool = True,
    run_time: dt.datetime | None = None,
    specs: Sequence[TransitionSpec] | None = None,
) -> DataFrame:
    """The full transition matrix of one or many pairs (the 12 report columns)."""
    counts, specs = transition_counts(table, pairs, exact, specs)
    matrix = transitions.transition_matrix(counts, specs, run_time or drift.run_time_now())
    return matrix.select(*TRANSITION_COLUMNS)
