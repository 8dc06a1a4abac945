"""How raw values and scores moved as a whole, and what moved them.

Drift rows leave these columns out, as nearly every row has a value of its own. Nulls, NaN and
infinite values are not counted; repeated rows are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurewatch.functions.text import category, qcol
from featurewatch.operators.reshape import to_long
from featurewatch.operators.transitions import TransitionSpec
from featurewatch.sources.versions import SnapshotPair
from featurewatch.workspace import stored


def _finite(name: str) -> Column:
    value = qcol(name).cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def transport_distance(rows: DataFrame, specs: Sequence[TransitionSpec], version_col: str = "version") -> DataFrame:
    """Per pair and column, the area between the cumulative shares of the latest and the previous values.

    Values are sorted by range partitioning. Each part sums its own counts, and the counts of
    the parts before it are added, so no task holds a whole column.
    """
    spark = rows.sparkSession
    roles = [(v, c, s.pair.latest_version, v == s.pair.latest_version) for s in specs for v in (s.pair.latest_version, s.pair.previous_version) for c in s.variables]
    roles = spark.createDataFrame(roles, "_version bigint, variable string, latest_version bigint, is_latest boolean")
    columns = sorted({c for s in specs for c in s.variables})
    data = rows.where(qcol(version_col).isin(sorted({v for s in specs for v in (s.pair.latest_version, s.pair.previous_version)})))
    values = to_long(data.withColumn("_version", qcol(version_col).cast("bigint")), ["_version"], {c: _finite(c) for c in columns}).where(F.col("value").isNotNull())
    series = ["latest_version", "variable"]
    counts = values.join(roles, ["_version", "variable"]).groupBy(*series, "value").agg(F.count_if("is_latest").alias("latest"), F.count_if(~F.col("is_latest")).alias("previous"))
    parts = stored(counts.repartitionByRange(*series, "value").withColumn("part", F.spark_partition_id()), "sorted-values")

    weighted = [F.sum(F.col(side) * F.col("value")).alias(f"sum_{side}") for side in ("latest", "previous")]
    totals = parts.groupBy(*series, "part").agg(F.sum("latest").alias("all_latest"), F.sum("previous").alias("all_previous"), F.min("value").alias("first"), *weighted)
    in_order = Window.partitionBy(*series).orderBy("part")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.coalesce(F.sum(f"all_{side}").over(before), F.lit(0)).alias(f"before_{side}") for side in ("latest", "previous")]
    sides = totals.groupBy(*series).agg(
        F.sum("all_latest").alias("values_latest"), F.sum("all_previous").alias("values_previous"), (F.sum("sum_latest") / F.sum("all_latest") - F.sum("sum_previous") / F.sum("all_previous")).alias("mean_diff")
    ).where("values_latest > 0 and values_previous > 0")
    known = totals.select(*series, "part", F.lead("first").over(in_order).alias("next_first"), *offsets).join(sides, series)

    within = Window.partitionBy(*series, "part").orderBy("value")
    running = [F.sum(side).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias(f"up_to_{side}") for side in ("latest", "previous")]
    steps = parts.select(*series, "part", "value", F.lead("value").over(within).alias("next"), *running).join(known, [*series, "part"])
    apart = F.expr("abs((before_latest + up_to_latest) / values_latest - (before_previous + up_to_previous) / values_previous)")
    area = F.coalesce(F.sum(apart * (F.coalesce("next", "next_first") - F.col("value"))), F.lit(0.0))
    areas = steps.groupBy(*series).agg(area.alias("area"))

    pairs = spark.createDataFrame([(s.pair.latest_version, s.pair.previous_version, c) for s in specs for c in s.variables], "latest_version bigint, previous_version bigint, variable string")
    numbers = totals.groupBy(*series).agg(F.sum("all_latest").alias("values_latest"), F.sum("all_previous").alias("values_previous"))
    found = pairs.join(numbers, series, "left").join(areas, series, "left").join(sides.select(*series, "mean_diff"), series, "left").na.fill(0, ["values_latest", "values_previous"])
    # Rounding must not put the distance below the difference of the means, nor part equal distributions.
    distance = F.when(F.col("area") > 0, F.greatest("area", F.abs("mean_diff"))).otherwise(F.col("area"))
    return found.select("latest_version", "previous_version", "variable", "values_latest", "values_previous", distance.alias("distance"), F.when(F.col("area") == 0, 0.0).otherwise(F.col("mean_diff")).alias("mean_diff"))


def decompose_shift(rows: DataFrame, pair: SnapshotPair, scores: Sequence[str], variables: Sequence[str], version_col: str = "version") -> DataFrame:
    """Split each score's change of mean into a changed mix of categories and changed scores within them.

    A category unseen on one side is taken to have the other side's mean score there.
    """
    data = rows.where(qcol(version_col).isin(pair.latest_version, pair.previous_version))
    latest = (qcol(version_col) == pair.latest_version).alias("latest")
    measured = data.select(latest, F.array(*[category(v) for v in variables]).alias("texts"), F.inline(F.array(*[F.struct(F.lit(s).alias("score"), _finite(s).alias("x")) for s in scores])))
    names = F.array(*map(F.lit, variables))
    cells = measured.where(F.col("x").isNotNull()).select("latest", "score", "x", F.inline(F.arrays_zip(names.alias("variable"), F.col("texts").alias("category"))))
    sides = {"latest": F.col("latest"), "previous": ~F.col("latest")}
    counts = cells.groupBy("score", "variable", "category").agg(
        *[F.count_if(which).alias(f"n_{side}") for side, which in sides.items()], *[F.sum(F.when(which, F.col("x"))).alias(f"sum_{side}") for side, which in sides.items()]
    )
    counts = stored(counts, "scores-by-category")
    totals = counts.groupBy("score", "variable").agg(*[F.sum(f"{kind}_{side}").alias(f"{kind}_all_{side}") for kind in ("n", "sum") for side in sides])
    a, b = (F.try_divide(f"n_{side}", f"n_all_{side}") for side in sides)
    own = [F.try_divide(f"sum_{side}", f"n_{side}") for side in sides]
    r, s = F.coalesce(own[0], own[1]), F.coalesce(own[1], own[0])
    effects = counts.join(totals, ["score", "variable"]).groupBy("score", "variable").agg(F.sum((a - b) * (r + s) / 2).alias("mix_effect"), F.sum((r - s) * (a + b) / 2).alias("score_effect"))
    grid = rows.sparkSession.createDataFrame([(s, v) for s in scores for v in variables], "score string, variable string")
    means = [F.try_divide(f"sum_all_{side}", f"n_all_{side}").alias(f"mean_{side}") for side in sides]
    return grid.join(totals, ["score", "variable"], "left").join(effects, ["score", "variable"], "left").select("score", "variable", *means, "mix_effect", "score_effect")
