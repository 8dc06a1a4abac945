"""Distinct counts per column and version, and the categorical-column test.

A column is categorical for a pair when the larger of its two per-side counts of
distinct non-null values lies in ``[min_cardinality, max_cardinality)``.

Exact counting of a high-cardinality column (free text, timestamps, keys) means
shuffling all its distinct values. The exact test avoids that: one pass with
HyperLogLog++ sketches (fixed-size buffers, no large shuffle) proves most columns
too large, and only the remaining small columns are counted exactly. The proof
relies on the sketch's linear-counting regime: ``n`` distinct values fill at most
``n`` registers, so the estimate can never exceed ``m * ln(m / (m - n))``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewatch.functions.text import qcol


# Sketch precision used when the sketch only rules columns out (128 registers).
PROOF_RSD = 0.1
# Estimates up to this are replaced by exact counts.
RECOUNTED = 40


def sketch_registers(rsd: float) -> int:
    """Register count Spark's HyperLogLog++ uses for a relative standard error."""
    p = math.ceil(2.0 * math.log(1.106 / rsd) / math.log(2.0))
    return 2 ** max(p, 4)


def sketch_bound(rsd: float, below: int) -> float:
    """Largest estimate a column with fewer than ``below`` distinct values can get."""
    m = sketch_registers(rsd)
    n = below - 1
    if n >= m:
        return math.inf
    return m * math.log(m / (m - n)) if n > 0 else 0.0


def distinct_counts(
    rows: DataFrame,
    columns: Sequence[str],
    version_col: str = "version",
    exact: bool = True,
    rsd: float = 0.05,
) -> DataFrame:
    """``(version, variable, distinct)`` for every version in ``rows`` and column.

    Nulls are not counted; arrays compare element by element.
    """
    if not columns:
        raise RuntimeError("no column to count")
    fn = (lambda c: F.count_distinct(qcol(c))) if exact else (lambda c: F.approx_count_distinct(qcol(c), rsd))
    per_version = rows.groupBy(version_col).agg(*[fn(c).cast("bigint").alias(f"_c{i}") for i, c in enumerate(columns)])
    return per_version.unpivot(
        [version_col], [F.col(f"_c{i}").alias(c) for i, c in enumerate(columns)], "variable", "distinct"
    )


def collect_counts(counts: DataFrame, version_col: str = "version") -> dict[tuple[int, str], int]:
    """Bring per-version counts (versions x columns numbers) to the driver to shape a plan."""
    return {(int(r[version_col]), r["variable"]): int(r["distinct"]) for r in counts.collect()}


def pair_cardinality(
    rows: DataFrame,
    latest_version: int,
    previous_version: int,
    columns: Sequence[str],
    version_col: str = "version",
    exact: bool = True,
    rsd: float = 0.05,
) -> DataFrame:
    """``(variable, distinct_latest, distinct_previous, distinct_max)`` for one pair.

    Small estimates are replaced by exact counts, since two values can share a sketch register.
    """
    data = rows.where(qcol(version_col).isin(latest_version, previous_version))
    counts = distinct_counts(data, columns, version_col, exact, rsd)
    if not exact:
        counts = _recounted(data, collect_counts(counts, version_col), version_col)
    v = qcol(version_col)
    side = counts.groupBy("variable").agg(
        F.coalesce(F.max(F.when(v == latest_version, F.col("distinct"))), F.lit(0)).alias("distinct_latest"),
        F.coalesce(F.max(F.when(v == previous_version, F.col("distinct"))), F.lit(0)).alias("distinct_previous"),
    )
    return side.withColumn("distinct_max", F.greatest("distinct_latest", "distinct_previous"))


def _recounted(rows: DataFrame, estimates: dict[tuple[int, str], int], version_col: str) -> DataFrame:
    """The estimates as ``(version, variable, distinct)``, with exact counts of the small ones."""
    small = [key for key, estimate in estimates.items() if estimate <= RECOUNTED]
    if small:
        of_side = [F.count_distinct(F.when(qcol(version_col) == version, qcol(name))) for version, name in small]
        estimates = estimates | dict(zip(small, rows.agg(*[c.alias(f"_c{k}") for k, c in enumerate(of_side)]).first(), strict=True))
    return rows.sparkSession.createDataFrame([(*key, count) for key, count in estimates.items()], f"`{version_col}` bigint, variable string, distinct bigint")


def unresolved_columns(
    rows: DataFrame, versions: Sequence[int], columns: Sequence[str], max_cardinality: int,
    version_col: str = "version", rsd: float = 0.05,
) -> tuple[list[str], dict[tuple[int, str], int]]:
    """Columns the sketch cannot prove to have ``max_cardinality`` or more values on some side.

    Returns them with the sketch estimates of all columns.
    """
    data = rows.where(qcol(version_col).isin(list(versions)))
    est = collect_counts(distinct_counts(data, columns, version_col, exact=False, rsd=rsd), version_col)
    # Without a finite bound the sketch rules nothing out.
    bound = sketch_bound(rsd, max_cardinality)
    bound = round(bound) if math.isfinite(bound) else bound
    # A side whose estimate exceeds the bound provably has max_cardinality or more
    # values, so its column cannot qualify; every other column needs an exact count.
    unresolved = [c for c in columns if all(est.get((v, c), 0) <= bound for v in versions)]
    return unresolved, est


def categorical_by_version(
    rows: DataFrame,
    pairs: Sequence[tuple[int, int, Sequence[str]]],
    min_cardinality: int,
    max_cardinality: int,
    version_col: str = "version",
    exact: bool = True,
    rsd: float = 0.05,
) -> list[dict[str, int]]:
    """For each ``(latest, previous, candidates)``, the qualifying columns and their larger count.

    All pairs share one sketch pass over the versions involved; with ``exact`` the
    columns the sketch cannot rule out get one exact pass. Otherwise only columns with
    few values do, since two values can share a sketch register and count as one.
    """
    versions = sorted({v for p in pairs for v in p[:2]})
    columns = sorted({c for p in pairs for c in p[2]})
    if not columns:
        return [{} for _ in pairs]
    # The sketch only has to rule columns out when counts are exact, and a coarse
    # sketch proves that as well as a fine one while costing less.
    unresolved, est = unresolved_columns(rows, versions, columns, max_cardinality, version_col,
                                         max(rsd, PROOF_RSD) if exact else rsd)
    counts = dict(est)
    if not exact:
        unresolved = [c for c in columns if all(est.get((v, c), 0) <= RECOUNTED for v in versions)]
    if unresolved:
        data = rows.where(qcol(version_col).isin(versions))
        counts.update(collect_counts(distinct_counts(data, unresolved, version_col, exact=True), version_col))
    out = []
    for latest, previous, candidates in pairs:
        chosen = {}
        for c in candidates:
            top = max(counts.get((latest, c), 0), counts.get((previous, c), 0))
            if min_cardinality <= top < max_cardinality:
                chosen[c] = top
        out.append(chosen)
    return out
