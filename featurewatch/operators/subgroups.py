"""Drift that shows only in a subgroup of the population.

A subgroup is described by up to ``max_conditions`` values of different columns and holds a
minimum share of the rows on both sides. Subgroups are found level by level: one of three
conditions can only be large enough if those of two of them are. Each level takes one pass
over the rows, which counts every category within every subgroup of that level; the counts
give both the level's drift and the subgroups of the next.

The work per row is a few products of 0/1 matrices in Arrow batches; exploding each row
into all its subgroups would send thousands of records per row. What is counted has a
bound that does not grow with the rows: at a support of 5 %, every combination of columns
has at most 20 subgroups, and a category can only drift by more than 5 points in one of
them if 0.25 % of all rows on a side have it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewatch.functions.text import category, qcol, share
from featurewatch.operators.drift import DriftSpec, wide_counts
from featurewatch.workspace import stored

MAX_CONDITIONS = 3
# Least share of all rows on each side, in percent, that makes a subgroup count.
MIN_SUPPORT = 5
# Rows and subgroups of one matrix product.
ROWS, GROUPS = 2048, 1024

COUNTS = "subgroup int, item int, latest bigint, previous bigint"

Item = tuple[str, str]


def _likely_items(rows: DataFrame, spec: DriftSpec, threshold: float, min_support: float, version_col: str) -> dict[Item, tuple[int, int]]:
    """Categories frequent enough to drift in some subgroup, with their latest and previous counts."""
    first, second = sorted([spec.pair.latest_version, spec.pair.previous_version])
    latest, previous = ("_n0", "_n1") if first == spec.pair.latest_version else ("_n1", "_n0")
    least = min(threshold, 100) / 100 * min_support / 100
    counts = wide_counts(rows, [spec], version_col)
    kept = counts.where((F.col(latest) >= least * spec.latest_rows) | (F.col(previous) >= least * spec.previous_rows))
    return {(r.variable, r.category): (r[latest], r[previous]) for r in kept.collect()}


def count_within(items: Sequence[Item], columns: Sequence[str], groups: np.ndarray, latest: int):
    """Count each item within each subgroup, for rows of a version and one text per column.

    A subgroup is a row of item numbers, filled up with ``len(items)``.
    """
    values = {name: [(k, text) for k, (variable, text) in enumerate(items) if variable == name] for name in columns}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, len(groups), len(items)), np.int64)
        for batch in batches:
            side = (batch.column(0).to_numpy() != latest).astype(int)
            held = np.zeros((len(batch), len(items) + 1), np.float32)
            held[:, -1] = 1
            for place, name in enumerate(columns, 1):
                if values[name]:
                    numbers, texts = zip(*values[name], strict=True)
                    found = pc.index_in(batch.column(place), value_set=pa.array(texts, pa.string())).fill_null(-1).to_numpy()
                    known = np.flatnonzero(found >= 0)
                    held[known, np.array(numbers)[found[known]]] = 1
            for which in (0, 1):
                mine = held[side == which]
                for a in range(0, len(mine), ROWS):
                    part = mine[a : a + ROWS]
                    for g in range(0, len(groups), GROUPS):
                        members = reduce(np.multiply, [part[:, column] for column in groups[g : g + GROUPS].T])
                        totals[which, g : g + GROUPS] += (members.T @ part[:, :-1]).astype(np.int64)
        group, item = np.nonzero(totals.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(group, pa.int32()), pa.array(item, pa.int32()), pa.array(totals[0, group, item]), pa.array(totals[1, group, item])], names=["subgroup", "item", "latest", "previous"])

    return run


def subgroup_drift(
    rows: DataFrame, spec: DriftSpec, threshold: float, min_support: float = MIN_SUPPORT, max_conditions: int = MAX_CONDITIONS, version_col: str = "version"
) -> DataFrame:
    """The most general subgroups in which a category's share moved by more than ``threshold`` points.

    ``conditions`` are texts like ``column=value``, empty for the whole population. A subgroup
    is left out for a category if fewer of its conditions already show that category
    drifting in the same direction. Null cells are the category ``(null)``.
    """
    columns = list(spec.variables)
    counts = _likely_items(rows, spec, threshold, min_support, version_col)
    items = sorted(counts)

    def large(latest: int, previous: int) -> bool:
        return 100 * latest >= min_support * spec.latest_rows and 100 * previous >= min_support * spec.previous_rows

    single = [k for k, item in enumerate(items) if large(*counts[item])]
    sides = [spec.pair.latest_version, spec.pair.previous_version]
    data = rows.where(qcol(version_col).isin(sides)).select(qcol(version_col).cast("bigint").alias("_version"), *[category(c).alias(f"_c{k}") for k, c in enumerate(columns)])

    spark = rows.sparkSession
    level = {(): (spec.latest_rows, spec.previous_rows)}
    levels = []
    for size in range(max_conditions + 1):
        if not level:
            break
        found = list(level)
        groups = np.array([[*group, *[len(items)] * (max_conditions - size)] for group in found], np.int64).reshape(len(found), max_conditions)
        counted = data.mapInArrow(count_within(items, columns, groups, sides[0]), COUNTS).groupBy("subgroup", "item")
        counted = stored(counted.agg(F.sum("latest").alias("latest"), F.sum("previous").alias("previous")), "subgroup-counts")
        named = [(k, sorted("=".join(items[i]) for i in group), [items[i][0] for i in group], *level[group]) for k, group in enumerate(found)]
        described = spark.createDataFrame(named, "subgroup int, conditions array<string>, used array<string>, rows_latest bigint, rows_previous bigint")
        levels.append(counted.join(described, "subgroup"))
        enough = counted.where(F.col("item").isin(single)).where(
            (100 * F.col("latest") >= min_support * spec.latest_rows) & (100 * F.col("previous") >= min_support * spec.previous_rows)
        )
        level = {}
        for r in enough.collect() if size < max_conditions else ():
            group = found[r.subgroup]
            if items[r.item][0] not in {items[i][0] for i in group}:
                level[tuple(sorted([*group, r.item]))] = (r.latest, r.previous)

    names = spark.createDataFrame([(k, *item) for k, item in enumerate(items)], "item int, variable string, category string")
    every = reduce(DataFrame.unionByName, levels).join(names, "item").where(~F.array_contains("used", F.col("variable")))
    shares = every.withColumn("pct_latest", share(F.col("latest"), F.col("rows_latest"), 4)).withColumn("pct_previous", share(F.col("previous"), F.col("rows_previous"), 4))
    drifted = shares.withColumn("pct_diff", F.round(F.col("pct_latest") - F.col("pct_previous"), 4)).where(F.abs("pct_diff") > threshold)
    drifted = stored(drifted.select("conditions", "variable", "category", "rows_latest", "rows_previous", "pct_latest", "pct_previous", "pct_diff"), "subgroup-drift")

    fewer = reduce(lambda sets, k: F.concat(sets, F.transform(sets, lambda s: F.array_append(s, F.get("conditions", F.lit(k))))), range(max_conditions), F.array(F.array().cast("array<string>")))
    wider = F.explode(F.array_distinct(F.transform(fewer, lambda s: F.array_sort(F.array_compact(s)))))
    general = drifted.select("conditions", "variable", "category", (F.col("pct_diff") > 0).alias("_up"))
    special = general.withColumn("_wider", wider).where(F.size("_wider") < F.size("conditions"))
    same = general.withColumnRenamed("conditions", "_wider")
    hidden = special.join(same, ["_wider", "variable", "category", "_up"], "left_semi").select("conditions", "variable", "category").distinct()
    return drifted.join(hidden, ["conditions", "variable", "category"], "left_anti")
