"""Reports derived from drift rows, transition counts and per-entity values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurewatch.functions.text import SIGNIFICANT, as_text, category, drift_flag, qcol, share, transition_type
from featurewatch.operators.drift import category_long
from featurewatch.operators.reshape import to_long
from featurewatch.workspace import cut_lineage


def flagged_variables(drift: DataFrame) -> DataFrame:
    """Per variable: categories, flagged categories, largest absolute change, any flag."""
    return drift.groupBy("variable").agg(
        F.count(F.lit(1)).cast("bigint").alias("categories"),
        F.count_if(F.col("drift_flag") == SIGNIFICANT).cast("bigint").alias("flagged"),
        F.max(F.abs("pct_diff")).alias("max_abs_pct_diff"),
    ).withColumn("any_flag", F.col("flagged") > 0)


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group with a ``rank`` column.

    A row-number filter lets Spark keep only ``k`` rows per group on the map
    side before the shuffle, so a large group never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_drifting(drift: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` categories with the largest absolute share change per variable."""
    order = [F.abs("pct_diff").desc_nulls_last(), F.col("category").asc()]
    return top_per_group(drift, ["variable"], order, k).select("variable", "rank", "category", "pct_diff", "drift_flag")


def stability_index(drift: DataFrame, floor: float = 0.0001) -> DataFrame:
    """Population stability index per variable from unrounded category shares."""
    a = F.col("freq_latest") / F.col("_latest_rows")
    b = F.col("freq_previous") / F.col("_previous_rows")
    a = F.when(a == 0, F.lit(floor)).otherwise(a)
    b = F.when(b == 0, F.lit(floor)).otherwise(b)
    return drift.groupBy("variable").agg(
        F.sum((a - b) * F.log(a / b)).alias("psi"), F.count(F.lit(1)).cast("bigint").alias("categories")
    )


def new_and_vanished(drift: DataFrame) -> DataFrame:
    """Categories seen only in the latest (new) or only in the previous (vanished) version."""
    return drift.where((F.col("freq_previous") == 0) | (F.col("freq_latest") == 0)).select(
        "variable",
        "category",
        F.when(F.col("freq_previous") == 0, F.lit("new")).otherwise(F.lit("vanished")).alias("status"),
        F.when(F.col("freq_previous") == 0, F.col("freq_latest")).otherwise(F.col("freq_previous")).alias("freq"),
    )


def null_rates(rows: DataFrame, latest: int, previous: int, columns: Sequence[str], latest_rows: int,
               previous_rows: int, version_col: str = "version") -> DataFrame:
    """Null counts and shares per column on both sides, in one aggregation."""
    v = qcol(version_col)
    data = rows.where(v.isin(latest, previous))
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count_if((v == latest) & qcol(c).isNull()).alias(f"_l{i}"))
        aggs.append(F.count_if((v == previous) & qcol(c).isNull()).alias(f"_p{i}"))
    wide = data.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("variable"), F.col(f"_l{i}").alias("nulls_latest"), F.col(f"_p{i}").alias("nulls_previous"))
        for i, c in enumerate(columns)
    ]
    long = wide.select(F.inline(F.array(*entries)))
    pl = share(F.col("nulls_latest"), F.lit(latest_rows), 4)
    pp = share(F.col("nulls_previous"), F.lit(previous_rows), 4)
    return long.select(
        "variable", F.col("nulls_latest").cast("bigint").alias("nulls_latest"),
        F.col("nulls_previous").cast("bigint").alias("nulls_previous"),
        pl.alias("pct_null_latest"), pp.alias("pct_null_previous"), F.round(pl - pp, 4).alias("pct_null_diff"),
    )


def sliced_drift(rows: DataFrame, latest: int, previous: int, slice_col: str, columns: Sequence[str],
                 threshold: float, version_col: str = "version") -> DataFrame:
    """Drift of each column within each slice, with the slice's rows as denominators."""
    v = qcol(version_col)
    data = rows.where(v.isin(latest, previous)).withColumn("_slice", category(slice_col))
    long = category_long(data, ["_slice", version_col], columns)
    counts = long.groupBy("_slice", "variable", "category").agg(
        F.count_if(v == latest).alias("freq_latest"), F.count_if(v == previous).alias("freq_previous")
    )
    totals = data.groupBy("_slice").agg(
        F.count_if(v == latest).alias("_latest_rows"), F.count_if(v == previous).alias("_previous_rows")
    )
    joined = counts.join(totals, "_slice")
    pl = share(F.col("freq_latest"), F.col("_latest_rows"), 4)
    pp = share(F.col("freq_previous"), F.col("_previous_rows"), 4)
    diff = F.round(pl - pp, 4)
    return joined.select(
        F.col("_slice").alias("slice"), "variable", "category", "freq_latest", "freq_previous",
        pl.alias("pct_latest"), pp.alias("pct_previous"), diff.alias("pct_diff"), drift_flag(diff, threshold).alias("drift_flag"),
    )


def quantiles(rows: DataFrame, latest: int, previous: int, columns: Sequence[str], probs: Sequence[float],
              accuracy: int = 10000, version_col: str = "version") -> DataFrame:
    """Approximate quantiles of numeric columns on both sides, ignoring nulls and NaN."""
    v = qcol(version_col)
    data = rows.where(v.isin(latest, previous))
    values = {c: qcol(c).cast("double") for c in columns}
    long = to_long(data, [version_col], values, value_name="x")
    usable = F.col("x").isNotNull() & ~F.isnan("x")
    q = long.groupBy("variable").agg(
        F.percentile_approx(F.when(usable & (v == latest), F.col("x")), list(probs), accuracy).alias("_l"),
        F.percentile_approx(F.when(usable & (v == previous), F.col("x")), list(probs), accuracy).alias("_p"),
    )
    entries = [
        F.struct(F.lit(float(p)).alias("quantile"), F.col("_l")[i].alias("value_latest"), F.col("_p")[i].alias("value_previous"))
        for i, p in enumerate(probs)
    ]
    return q.select("variable", F.inline(F.array(*entries)))


def single_row_values(rows: DataFrame, key: str, versions: Sequence[int], columns: Sequence[str],
                      version_col: str = "version") -> DataFrame:
    """Per non-null key with exactly one row in each version: each column's text value per version.

    One aggregation by key with partial aggregation, so no row is joined back and
    a key with many rows never gathers them in one task. Columns are named
    ``<column>@<i>`` for the i-th version.
    """
    v = qcol(version_col)
    aggs = [F.count_if(v == ver).alias(f"_n{i}") for i, ver in enumerate(versions)]
    for i, ver in enumerate(versions):
        for c in columns:
            aggs.append(F.first(F.when(v == ver, as_text(c)), ignorenulls=True).alias(f"{c}@{i}"))
    per_key = rows.where(v.isin(list(versions)) & qcol(key).isNotNull()).groupBy(key).agg(*aggs)
    one_each = F.lit(True)
    for i in range(len(versions)):
        one_each = one_each & (F.col(f"_n{i}") == 1)
    return per_key.where(one_each).drop(*[f"_n{i}" for i in range(len(versions))])


def flip_flops(values: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(variable, first_value, middle_value, customers)`` for x, y, x sequences with x != y."""
    entries = [
        F.struct(F.lit(c).alias("variable"), qcol(f"{c}@0").alias("a"), qcol(f"{c}@1").alias("b"), qcol(f"{c}@2").alias("c"))
        for c in columns
    ]
    long = values.select(F.inline(F.array(*entries)))
    hit = long.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") == F.col("c")) & (F.col("a") != F.col("b")))
    return hit.groupBy("variable", F.col("a").alias("first_value"), F.col("b").alias("middle_value")).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")
    )


def changed_columns(values: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``(key, changed, n_changed)``: columns whose text differs, null-safe, in ``columns`` order."""
    flags = [F.when(~qcol(f"{c}@0").eqNullSafe(qcol(f"{c}@1")), F.lit(c)) for c in columns]
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return values.select(qcol(key), changed.alias("changed")).where(F.size("changed") > 0).withColumn(
        "n_changed", F.size("changed").cast("int")
    )


def transition_stability(counts: DataFrame) -> DataFrame:
    """Per variable: pair counts of each transition type and the share of stayers."""
    typed = counts.withColumn("_t", transition_type(F.col("previous_value"), F.col("latest_value")))
    kinds = ["stayed", "moved", "new_in_latest", "missing_in_latest", "both_null"]
    wide = typed.groupBy("variable").agg(
        *[F.sum(F.when(F.col("_t") == k, F.col("count")).otherwise(F.lit(0))).cast("bigint").alias(k) for k in kinds]
    )
    movers = F.col("stayed") + F.col("moved")
    return wide.withColumn(
        "stay_pct", F.when(movers > 0, F.round(F.lit(100) * F.col("stayed") / movers, 2))
    )


def flow_balance(counts: DataFrame) -> DataFrame:
    """Per variable and non-null value: stayers, inflow from other values or null, outflow."""
    same = F.col("previous_value").eqNullSafe(F.col("latest_value"))
    ends = counts.where(F.col("latest_value").isNotNull()).select(
        "variable", F.col("latest_value").alias("value"),
        F.when(same, F.col("count")).otherwise(0).alias("stayed"),
        F.when(~same, F.col("count")).otherwise(0).alias("inflow"), F.lit(0).cast("bigint").alias("outflow"),
    )
    starts = counts.where(F.col("previous_value").isNotNull() & ~same).select(
        "variable", F.col("previous_value").alias("value"), F.lit(0).cast("bigint").alias("stayed"),
        F.lit(0).cast("bigint").alias("inflow"), F.col("count").alias("outflow"),
    )
    return ends.unionByName(starts).groupBy("variable", "value").agg(
        F.sum("stayed").cast("bigint").alias("stayed"), F.sum("inflow").cast("bigint").alias("inflow"),
        F.sum("outflow").cast("bigint").alias("outflow"),
    ).withColumn("net", F.col("inflow") - F.col("outflow"))


def share_projection(counts: DataFrame, steps: int = 4, none_state: str = "(none)") -> DataFrame:
    """Project state shares ``steps`` weeks ahead with the observed transition rates.

    ``counts`` holds one variable's ``(previous_value, latest_value, count)``;
    null or absent is the state ``none_state``. A state never seen on the
    previous side keeps its share. The rate matrix has one row per observed
    state pair, so each step is a small join and aggregation.
    """
    c = counts.select(
        F.coalesce("previous_value", F.lit(none_state)).alias("i"),
        F.coalesce("latest_value", F.lit(none_state)).alias("j"),
        F.col("count").cast("double").alias("c"),
    ).groupBy("i", "j").agg(F.sum("c").alias("c"))
    # Every step below reads the counts; they are a few hundred rows, stored once.
    c = cut_lineage(c)
    out_total = c.groupBy("i").agg(F.sum("c").alias("_out"))
    states = c.select(F.col("i").alias("state")).union(c.select(F.col("j").alias("state"))).distinct()
    rates = c.join(out_total, "i").select("i", "j", (F.col("c") / F.col("_out")).alias("p"))
    absorbing = states.join(out_total.withColumnRenamed("i", "state"), "state", "left_anti").select(
        F.col("state").alias("i"), F.col("state").alias("j"), F.lit(1.0).alias("p")
    )
    rates = rates.unionByName(absorbing)
    # The state vector has one row per state, so a window over all of it is small.
    s = c.groupBy("j").agg(F.sum("c").alias("c")).select(
        F.col("j").alias("state"), (F.col("c") / F.sum("c").over(Window.partitionBy())).alias("s")
    )
    rates = cut_lineage(rates)
    s = cut_lineage(s)
    frames = [s.withColumn("step", F.lit(0))]
    for k in range(1, steps + 1):
        s = s.join(rates, s["state"] == rates["i"]).groupBy(F.col("j").alias("state")).agg(F.sum(F.col("s") * F.col("p")).alias("s"))
        # Each step's vector is stored, so step k does not recompute steps 1 to k-1.
        s = cut_lineage(s)
        frames.append(s.withColumn("step", F.lit(k)))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    grid = states.select("state", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("step"))
    return grid.join(result, ["state", "step"], "left").select(
        F.col("step").cast("int"), "state", (F.coalesce("s", F.lit(0.0)) * F.lit(100.0)).alias("share")
    )


def distribution_distance(counts: DataFrame) -> DataFrame:
    """Per variable: total variation distance, Jensen-Shannon divergence and chi-square statistic.

    ``counts`` holds ``variable, freq_latest, freq_previous, _latest_rows,
    _previous_rows`` per category. Shares are unrounded; the divergence uses
    natural logarithms and a zero share contributes nothing. The chi-square
    statistic compares the two sides' category counts (a 2 x k table) with
    ``k - 1`` degrees of freedom.
    """
    a = F.col("freq_latest") / F.col("_latest_rows")
    b = F.col("freq_previous") / F.col("_previous_rows")
    m = (a + b) / 2

    def kl_term(p: Column) -> Column:
        return F.when(p > 0, p * F.log(p / m)).otherwise(F.lit(0.0))

    total = F.col("_latest_rows") + F.col("_previous_rows")
    both = F.col("freq_latest") + F.col("freq_previous")
    e_latest = F.col("_latest_rows") * both / total
    e_previous = F.col("_previous_rows") * both / total
    chi = (F.col("freq_latest") - e_latest) ** 2 / e_latest + (F.col("freq_previous") - e_previous) ** 2 / e_previous
    return counts.groupBy("variable").agg(
        F.count(F.lit(1)).cast("bigint").alias("categories"),
        (F.sum(F.abs(a - b)) / 2).alias("total_variation"),
        (F.sum(kl_term(a) + kl_term(b)) / 2).alias("jensen_shannon"),
        F.sum(chi).alias("chi_square"),
    ).withColumn("degrees_of_freedom", (F.col("categories") - 1).cast("bigint"))
