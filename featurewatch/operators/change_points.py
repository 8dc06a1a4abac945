"""Weeks in which a category's share moved to a new lasting level.

Each series of weekly shares is cut into runs so that the squared distances from the runs'
means, plus a penalty per run, are lowest. Dynamic programming finds that cut; ends that can
no longer begin a better run are pruned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The squared drift threshold: a lasting move by so many points is worth a run of its own.
PENALTY = 25.0

RUN = "array<struct<begin: int, end: int, mean: double>>"


def best_runs(shares: np.ndarray, penalty: float = PENALTY) -> list[tuple[int, int]]:
    """``(begin, end)`` of the cheapest runs; among equal costs the fewest runs, then the earliest cuts."""
    count = len(shares)
    centred = shares - shares.mean() if count else shares
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    # Cost and number of runs from each week on, and where its first run ends.
    best, ends = [(0.0, 0)] * (count + 1), [count] * (count + 1)
    open_ends: list[int] = []
    for begin in range(count - 1, -1, -1):
        open_ends.insert(0, begin + 1)
        costs = {end: max(squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin), 0.0) + best[end][0] for end in open_ends}
        ends[begin] = min(open_ends, key=lambda end: (round(costs[end] + penalty, 9), best[end][1], end))
        best[begin] = (costs[ends[begin]] + penalty, best[ends[begin]][1] + 1)
        # A run that crosses this week costs at least as much as one that ends here and begins anew.
        open_ends = [end for end in open_ends if costs[end] <= best[begin][0] + 1e-6]
    runs, begin = [], 0
    while begin < count:
        runs.append((begin, ends[begin]))
        begin = ends[begin]
    return runs


def _runs(penalty: float):
    def run(column: pa.Array) -> pa.Array:
        series = [np.array(x, float) for x in column.to_pylist()]
        found = [[{"begin": a, "end": b, "mean": float(x[a:b].mean())} for a, b in best_runs(x, penalty)] for x in series]
        return pa.array(found, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("mean", pa.float64())])))

    return F.arrow_udf(run, RUN).asNondeterministic()


def share_levels(history: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """One row per run of weeks in which a category kept its level, with the step from the run before.

    A category's share is 0 in the variable's weeks without it; weeks with only null shares are
    left out.
    """
    weekly = history.groupBy("variable", "category", "latest_week").agg(F.avg("pct_latest").alias("share"))
    known = weekly.groupBy("variable", "category").agg(F.map_from_entries(F.collect_list(F.struct("latest_week", "share"))).alias("known"))
    weeks = history.groupBy("variable").agg(F.array_sort(F.collect_set("latest_week")).alias("weeks"))
    filled = F.expr("transform(weeks, w -> struct(w as week, if(map_contains_key(known, w), known[w], 0D) as share))")
    series = known.join(weeks, "variable").select("variable", "category", F.filter(filled, lambda s: s["share"].isNotNull()).alias("series"))
    cut = series.withColumn("runs", _runs(penalty)(F.col("series.share")))
    runs = cut.select("variable", "category", "series", "runs", F.posexplode("runs").alias("place", "run"))
    return runs.select(
        "variable", "category", F.expr("series[run.begin].week").alias("first_week"), F.expr("series[run.end - 1].week").alias("last_week"),
        F.expr("cast(run.end - run.begin as bigint)").alias("weeks"), F.col("run.mean").alias("mean_pct"), F.expr("if(place > 0, run.mean - runs[greatest(place - 1, 0)].mean, null)").alias("step"),
    )
