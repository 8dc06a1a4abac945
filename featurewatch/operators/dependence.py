"""How strongly columns depend on each other, and the tree of the strongest dependences.

All pairs of values are counted in one pass, as products of 0/1 matrices. The columns have
few values, so their pairs are few, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewatch.functions.text import as_text, qcol
from featurewatch.operators.reshape import to_long
from featurewatch.operators.subgroups import COUNTS, count_within
from featurewatch.sources.versions import SnapshotPair
from featurewatch.workspace import stored

# Stands for null among the values, which are prefixed so that no text equals it.
NULL = "null"


def _value(name: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), as_text(name)), F.lit(NULL))


def strongest_tree(weights: dict[tuple[str, str], float]) -> set[tuple[str, str]]:
    """The pairs that connect all names without a cycle and have the greatest sum; ties go by name."""
    group = {name: name for pair in weights for name in pair}
    tree = set()
    for a, b in sorted(weights, key=lambda pair: (-weights[pair], pair)):
        if group[a] != group[b]:
            tree.add((a, b))
            joined = group[b]
            group = {name: group[a] if g == joined else g for name, g in group.items()}
    return tree


def dependence(rows: DataFrame, pair: SnapshotPair, columns: Sequence[str], version_col: str = "version") -> DataFrame:
    """Mutual information of every two columns on both sides, in nats, and whether each side's tree has the pair."""
    version = qcol(version_col)
    data = rows.where(version.isin(pair.latest_version, pair.previous_version))
    values = to_long(data, [], {c: _value(c) for c in columns}).distinct().collect()
    items = sorted((r.variable, r.value) for r in values)
    single = np.arange(len(items)).reshape(-1, 1)
    texts = data.select(version.cast("bigint").alias("_version"), *[_value(c).alias(f"_c{k}") for k, c in enumerate(columns)])
    counted = texts.mapInArrow(count_within(items, columns, single, pair.latest_version), COUNTS)
    counted = stored(counted.groupBy("subgroup", "item").agg(F.sum("latest").alias("latest"), F.sum("previous").alias("previous")), "value-pairs")

    names = rows.sparkSession.createDataFrame([(k, variable) for k, (variable, _) in enumerate(items)], "item int, variable string")
    alone = counted.where("subgroup = item").select("item", F.col("latest").alias("n_latest"), F.col("previous").alias("n_previous")).join(names, "item")
    sides = [alone.select(*[F.col(c).alias(f"{c}_{side}") for c in alone.columns]) for side in "ab"]
    joint = counted.join(sides[0], F.col("subgroup") == F.col("item_a")).join(sides[1], F.col("item") == F.col("item_b")).where("variable_a < variable_b")

    def information(side: str) -> Column:
        n, total = F.col(side), F.lit(float(max(totals[side], 1)))
        term = n / total * F.ln(n * total / (F.col(f"n_{side}_a") * F.col(f"n_{side}_b")))
        return F.round(F.sum(F.when(n > 0, term).otherwise(0.0)), 9)

    totals = alone.where(F.col("variable") == columns[0]).agg(F.sum("n_latest").alias("latest"), F.sum("n_previous").alias("previous")).first().asDict()
    found = stored(joint.groupBy("variable_a", "variable_b").agg(information("latest").alias("mi_latest"), information("previous").alias("mi_previous")), "dependences")
    # One row for every two columns.
    pairs = {(r.variable_a, r.variable_b): r for r in found.collect()}
    trees = [strongest_tree({names: r[side] for names, r in pairs.items()}) for side in ("mi_latest", "mi_previous")]
    marked = [(*names, *(names in tree for tree in trees)) for names in pairs]
    marks = rows.sparkSession.createDataFrame(marked, "variable_a string, variable_b string, in_tree_latest boolean, in_tree_previous boolean")
    difference = F.round(F.col("mi_latest") - F.col("mi_previous"), 9).alias("mi_diff")
    return found.join(marks, ["variable_a", "variable_b"]).select("variable_a", "variable_b", "mi_latest", "mi_previous", difference, "in_tree_latest", "in_tree_previous")
