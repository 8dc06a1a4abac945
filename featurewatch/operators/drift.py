"""Distribution drift: per column and category, counts and shares in two versions.

Every pair of versions is answered from one scan and one aggregation: the rows of
all versions involved are reshaped to ``(version, variable, category)`` and
grouped by ``(variable, category)`` with one conditional count per version.
Partial aggregation runs before the shuffle, so a hot category costs one row per
map task. Population sizes are known row counts, stamped in as literals, so no
window over a variable (which would put a high-cardinality column in one task) is
needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewatch.functions.text import category, drift_flag, qcol, share
from featurewatch.operators.reshape import to_long
from featurewatch.sources.versions import SnapshotPair

DRIFT_COLUMNS = [
    "category",
    "freq_latest",
    "freq_previous",
    "pct_latest",
    "pct_previous",
    "freq_diff",
    "pct_diff",
    "drift_flag",
    "variable",
    "latest_version",
    "previous_version",
    "latest_week",
    "previous_week",
    "run_timestamp",
]

DRIFT_SCHEMA = (
    "category string, freq_latest bigint, freq_previous bigint, pct_latest double, pct_previous double, "
    "freq_diff bigint, pct_diff double, drift_flag string, variable string, latest_version bigint, "
    "previous_version bigint, latest_week date, previous_week date, run_timestamp timestamp"
)


@dataclass(frozen=True)
class DriftSpec:
    """One comparison: the pair, the variables it reports and each side's row count."""

    pair: SnapshotPair
    variables: tuple[str, ...]
    latest_rows: int
    previous_rows: int


def category_long(rows: DataFrame, ids: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``(ids..., variable, category)`` with null cells as ``(null)``."""
    return to_long(rows, ids, {c: category(c) for c in columns}, value_name="category")


def histogram(rows: DataFrame, columns: Sequence[str], version_col: str = "version") -> DataFrame:
    """``(version, variable, category, freq)`` over all given rows."""
    return category_long(rows, [version_col], columns).groupBy(version_col, "variable", "category").agg(
        F.count(F.lit(1)).alias("freq")
    )


def _versions(specs: Sequence[DriftSpec]) -> list[int]:
    return sorted({s.pair.latest_version for s in specs} | {s.pair.previous_version for s in specs})


def _variables(specs: Sequence[DriftSpec]) -> list[str]:
    seen: dict[str, None] = {}
    for s in specs:
        for v in s.variables:
            seen.setdefault(v, None)
    return list(seen)


def wide_counts(rows: DataFrame, specs: Sequence[DriftSpec], version_col: str = "version") -> DataFrame:
    """``(variable, category, _n0, _n1, ...)``: one count column per version involved."""
    versions = _versions(specs)
    data = rows.where(qcol(version_col).isin(versions))
    long = category_long(data, [version_col], _variables(specs))
    v = qcol(version_col)
    return long.groupBy("variable", "category").agg(
        *[F.count_if(v == F.lit(ver)).alias(f"_n{i}") for i, ver in enumerate(versions)]
    )


def wide_counts_from_histogram(hist: DataFrame, specs: Sequence[DriftSpec], version_col: str = "version") -> DataFrame:
    """As :func:`wide_counts`, from already aggregated ``(version, variable, category, freq)``."""
    versions = _versions(specs)
    v = qcol(version_col)
    return (
        hist.where(v.isin(versions))
        .groupBy("variable", "category")
        .agg(*[F.sum(F.when(v == F.lit(ver), F.col("freq")).otherwise(F.lit(0))).cast("bigint").alias(f"_n{i}")
               for i, ver in enumerate(versions)])
    )


_ENTRY_FIELDS = [
    "freq_latest", "freq_previous", "latest_version", "previous_version", "latest_week", "previous_week",
    "_latest_rows", "_previous_rows", "_reported",
]


def drift_rows(counts: DataFrame, specs: Sequence[DriftSpec], threshold: float, run_time: dt.datetime) -> DataFrame:
    """Drift report rows for each spec from :func:`wide_counts` output."""
    index = {ver: i for i, ver in enumerate(_versions(specs))}
    entries = []
    for s in specs:
        p = s.pair
        entries.append(
            F.struct(
                F.col(f"_n{index[p.latest_version]}").alias("freq_latest"),
                F.col(f"_n{index[p.previous_version]}").alias("freq_previous"),
                F.lit(p.latest_version).cast("bigint").alias("latest_version"),
                F.lit(p.previous_version).cast("bigint").alias("previous_version"),
                F.lit(p.latest_week).cast("date").alias("latest_week"),
                F.lit(p.previous_week).cast("date").alias("previous_week"),
                F.lit(s.latest_rows).cast("bigint").alias("_latest_rows"),
                F.lit(s.previous_rows).cast("bigint").alias("_previous_rows"),
                F.col("variable").isin(list(s.variables)).alias("_reported"),
            )
        )
    if len(entries) == 1:
        # One pair: project its columns directly instead of generating rows.
        fields = [entries[0][f] for f in _ENTRY_FIELDS]
        per_pair = counts.select("variable", "category", *[c.alias(f) for c, f in zip(fields, _ENTRY_FIELDS)])
    else:
        per_pair = counts.select("variable", "category", F.inline(F.array(*entries)))
    per_pair = per_pair.where(F.col("_reported") & ((F.col("freq_latest") > 0) | (F.col("freq_previous") > 0)))
    return finish_drift(per_pair, threshold, run_time)


def finish_drift(rows: DataFrame, threshold: float, run_time: dt.datetime, extra: Sequence[str] = ()) -> DataFrame:
    """Shares, differences and flag from ``freq_*`` and ``_latest_rows``/``_previous_rows``."""
    pct_latest = share(F.col("freq_latest"), F.col("_latest_rows"), 4)
    pct_previous = share(F.col("freq_previous"), F.col("_previous_rows"), 4)
    with_pct = rows.withColumns({"pct_latest": pct_latest, "pct_previous": pct_previous})
    pct_diff = F.round(F.col("pct_latest") - F.col("pct_previous"), 4)
    return with_pct.select(
        *[qcol(c) for c in extra],
        "category",
        "freq_latest",
        "freq_previous",
        "pct_latest",
        "pct_previous",
        (F.col("freq_latest") - F.col("freq_previous")).alias("freq_diff"),
        pct_diff.alias("pct_diff"),
        drift_flag(pct_diff, threshold).alias("drift_flag"),
        "variable",
        "latest_version",
        "previous_version",
        "latest_week",
        "previous_week",
        F.lit(run_time).cast("timestamp").alias("run_timestamp"),
    )


def drift_for_pairs(
    rows: DataFrame,
    specs: Sequence[DriftSpec],
    threshold: float,
    run_time: dt.datetime,
    version_col: str = "version",
) -> DataFrame:
    """Drift of every spec in one pass over the snapshot rows."""
    if not specs or not any(s.variables for s in specs):
        raise RuntimeError("no column to report drift on")
    specs = [s for s in specs if s.variables]
    return drift_rows(wide_counts(rows, specs, version_col), specs, threshold, run_time)


def run_time_now() -> dt.datetime:
    """One wall-clock instant, taken once and stamped on every row of a run."""
    return dt.datetime.now(dt.timezone.utc)
