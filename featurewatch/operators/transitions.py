"""How entities moved between values of categorical columns.

Rows of two versions pair when their keys are equal and not null; ``m`` rows
against ``n`` give ``m x n`` pairs, and a row without partner stands alone with
the other side null. Keys with at most one row per side meet as whole rows.

The pairs of repeated keys are never materialised: each side is first reduced to
``(key, variable, value) -> rows``, and each key's value counts are multiplied.
Because a categorical column has fewer than ``max_cardinality`` values per side,
the per-key value lists are bounded however many rows share a key, and partial
aggregation before the shuffle keeps a hot key to a few rows per map task.

Several pairs (all weekly pairs, or one latest against several earlier
versions) are answered in one pass: each row is tagged with the pairs it plays a
side in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurewatch.functions.text import as_text, qcol, share, transition_type
from featurewatch.sources.versions import SnapshotPair

TRANSITION_COLUMNS = [
    "variable",
    "previous_value",
    "latest_value",
    "count",
    "latest_version",
    "previous_version",
    "latest_week",
    "previous_week",
    "created_at",
    "pct_of_previous",
    "transition_type",
    "pct_of_latest",
]

TRANSITION_SCHEMA = (
    "variable string, previous_value string, latest_value string, count bigint, latest_version bigint, "
    "previous_version bigint, latest_week date, previous_week date, created_at timestamp, "
    "pct_of_previous double, transition_type string, pct_of_latest double"
)

PREVIOUS, LATEST = 0, 1
# Rows of one key in the compared versions from which on they are counted before they are shuffled.
CROWD = 10_000
# Values that are sorted in one part, so that a task needs no more memory when there are more rows.
PART_VALUES = 4_000_000


@dataclass(frozen=True)
class TransitionSpec:
    """One comparison and the categorical columns it covers."""

    pair: SnapshotPair
    variables: tuple[str, ...]


def _roles(specs: Sequence[TransitionSpec], version: Column) -> Column:
    """Array of ``(pair, side)`` a row of ``version`` plays."""
    by_version: dict[int, list[tuple[int, int]]] = {}
    for i, s in enumerate(specs):
        by_version.setdefault(s.pair.previous_version, []).append((i, PREVIOUS))
        by_version.setdefault(s.pair.latest_version, []).append((i, LATEST))
    expr = None
    for ver, roles in by_version.items():
        arr = F.array(*[F.struct(F.lit(i).alias("pair"), F.lit(side).alias("side")) for i, side in roles])
        expr = F.when(version == F.lit(ver), arr) if expr is None else expr.when(version == F.lit(ver), arr)
    return expr


def _reported(specs: Sequence[TransitionSpec], variables: Sequence[str]) -> Column:
    """Whether the row's column id belongs to its pair's columns."""
    index = {v: i for i, v in enumerate(variables)}
    expr = None
    for i, s in enumerate(specs):
        cond = F.col("_var").isin([index[v] for v in s.variables])
        expr = F.when(F.col("pair") == i, cond) if expr is None else expr.when(F.col("pair") == i, cond)
    return expr.otherwise(F.lit(False))


def _texts(rows: DataFrame, specs: Sequence[TransitionSpec], key: str, version_col: str) -> DataFrame:
    """``(_version, _key, _values)``: each row of the compared versions, with the text of all columns of the specs."""
    variables = spec_variables(specs)
    if not variables:
        raise RuntimeError("no categorical column to compare")
    versions = sorted({s.pair.latest_version for s in specs} | {s.pair.previous_version for s in specs})
    return rows.where(qcol(version_col).isin(versions)).select(
        qcol(version_col).alias("_version"), qcol(key).alias("_key"), F.array(*map(as_text, variables)).alias("_values")
    )


def _sides(texts: DataFrame, specs: Sequence[TransitionSpec]) -> DataFrame:
    """``(pair, side, _key, _values)``: each row once per role."""
    return texts.select("_key", F.inline(_roles(specs, F.col("_version"))), "_values")


def _side_sizes() -> list[Column]:
    return [F.count_if(F.col("side") == side).alias(n) for side, n in ((PREVIOUS, "n_previous"), (LATEST, "n_latest"))]


def _value_counts(sides: DataFrame, specs: Sequence[TransitionSpec], key: str) -> DataFrame:
    # The key is exploded with the values: rows that a join already placed by key are then
    # still counted before one more shuffle, and the join may split a hot key over tasks.
    variables = spec_variables(specs)
    cells = [F.struct("_key", F.lit(i).alias("_var"), F.get("_values", F.lit(i)).alias("value")) for i in range(len(variables))]
    counts = sides.select("pair", "side", F.inline(F.array(*cells))).where(_reported(specs, variables)).groupBy("pair", "_key", "_var", "value").agg(*_side_sizes())
    return counts.withColumnRenamed("_key", key)


def entity_value_counts(rows: DataFrame, specs: Sequence[TransitionSpec], key: str, version_col: str = "version") -> DataFrame:
    """``(pair, key, _var, value, n_previous, n_latest)``: rows per entity, column and value on each side.

    ``_var`` indexes :func:`spec_variables`; a small integer keeps the shuffled
    records short. Partial aggregation runs before the shuffle, so however many
    rows share a key, each map task sends at most one record per value.
    """
    return _value_counts(_sides(_texts(rows, specs, key, version_col), specs), specs, key)


def entity_pairs(rows: DataFrame, specs: Sequence[TransitionSpec], key: str, version_col: str = "version") -> DataFrame:
    """``(pair, key, variable, previous_value, latest_value, count)`` for every entity.

    Rows meet whole, in one shuffle by key, and are made long afterwards. Where a key
    repeats on a side, its rows are counted value by value, by :func:`value_pairs`. Null
    and very frequent keys, which would crowd one task, are counted so before any shuffle.
    """
    variables = spec_variables(specs)
    texts = _texts(rows, specs, key, version_col)
    keyed = texts.where(F.col("_key").isNotNull())
    # At most one key for every CROWD rows.
    crowds = F.broadcast(keyed.groupBy("_key").count().where(F.col("count") >= CROWD).select("_key"))
    # With a number given, Spark keeps all parts: merged ones would each be sorted in the memory of one task.
    values = _sides(keyed, specs).count() * len(variables)
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), values // PART_VALUES + 1)
    sides = _sides(keyed.join(crowds, "_key", "left_anti").repartition(parts, "_key"), specs)
    single = (F.col("n_previous") <= 1) & (F.col("n_latest") <= 1)

    def only(side: int) -> Column:
        return F.max(F.when(F.col("side") == side, F.col("_values")))

    met = sides.groupBy("pair", "_key").agg(*_side_sizes(), only(PREVIOUS).alias("_p"), only(LATEST).alias("_l")).where(single)
    cells = [F.struct(F.lit(i).alias("_var"), F.lit(v).alias("variable"), F.get("_p", F.lit(i)).alias("previous_value"), F.get("_l", F.lit(i)).alias("latest_value")) for i, v in enumerate(variables)]
    alone = met.select("pair", F.col("_key").alias(key), F.inline(F.array(*cells))).where(_reported(specs, variables))
    found = alone.drop("_var").withColumn("count", F.lit(1).cast("bigint"))

    listed = sides.groupBy("pair", "_key").agg(*_side_sizes(), F.collect_list(F.struct("side", "_values")).alias("_rows")).where(~single)
    repeated = listed.select("pair", "_key", F.inline("_rows"))
    crowded = _sides(keyed.join(crowds, "_key", "left_semi").unionByName(texts.where(F.col("_key").isNull())), specs)
    for part in (repeated, crowded):
        found = found.unionByName(value_pairs(_value_counts(part, specs, key), key, variables))
    return found


def spec_variables(specs: Sequence[TransitionSpec]) -> list[str]:
    """All columns of the specs, in code-point order; ``_var`` indexes this list."""
    return sorted({v for s in specs for v in s.variables})


def value_pairs(counts: DataFrame, key: str, variables: Sequence[str]) -> DataFrame:
    """``(pair, key, variable, previous_value, latest_value, count)`` from per-entity value counts.

    Each entity's values on both sides are gathered per ``(pair, key, column)``;
    a side has fewer than ``max_cardinality`` values per key, so the lists are
    bounded. Exploding both lists pairs every previous value with every latest
    value, and a pair's count is the product of its two row counts (``m x n``
    pairs without listing them). An empty side explodes to one null, giving the
    lone rows of entities absent on that side. A null key never pairs: its group
    is split into a previous-only and a latest-only half first; an empty half has no rows.
    """

    def side_list(n: str) -> Column:
        return F.collect_list(F.when(F.col(n) > 0, F.struct(F.col("value"), F.col(n).alias("n"))))

    per_entity = counts.groupBy("pair", qcol(key), "_var").agg(
        side_list("n_previous").alias("previous"), side_list("n_latest").alias("latest")
    )
    empty = F.slice("previous", 1, 0)
    halves = F.when(
        qcol(key).isNull(),
        F.array(
            F.struct(F.col("previous").alias("p"), empty.alias("l")),
            F.struct(empty.alias("p"), F.col("latest").alias("l")),
        ),
    ).otherwise(F.array(F.struct(F.col("previous").alias("p"), F.col("latest").alias("l"))))
    split = per_entity.select("pair", qcol(key), "_var", F.explode(halves).alias("_h")).where("size(_h.p) + size(_h.l) > 0")
    one_side = split.select("pair", qcol(key), "_var", F.explode_outer("_h.p").alias("_p"), "_h.l")
    both = one_side.select("pair", qcol(key), "_var", "_p", F.explode_outer("l").alias("_l"))
    name = F.element_at(F.array(*[F.lit(v) for v in variables]), F.col("_var") + 1)
    n = F.coalesce(F.col("_p.n"), F.lit(1)) * F.coalesce(F.col("_l.n"), F.lit(1))
    return both.select(
        "pair", qcol(key), name.alias("variable"), F.col("_p.value").alias("previous_value"),
        F.col("_l.value").alias("latest_value"), n.cast("bigint").alias("count"),
    )


def transition_counts(rows: DataFrame, specs: Sequence[TransitionSpec], key: str, version_col: str = "version") -> DataFrame:
    """``(pair, variable, previous_value, latest_value, count)`` for every spec."""
    pairs = entity_pairs(rows, specs, key, version_col)
    return pairs.groupBy("pair", "variable", "previous_value", "latest_value").agg(
        F.sum("count").cast("bigint").alias("count")
    )


def stamp_pairs(df: DataFrame, specs: Sequence[TransitionSpec]) -> DataFrame:
    """Replace the pair index by the pair's versions and dates."""
    info = F.array(
        *[
            F.struct(
                F.lit(s.pair.latest_version).cast("bigint").alias("latest_version"),
                F.lit(s.pair.previous_version).cast("bigint").alias("previous_version"),
                F.lit(s.pair.latest_week).cast("date").alias("latest_week"),
                F.lit(s.pair.previous_week).cast("date").alias("previous_week"),
            )
            for s in specs
        ]
    )
    picked = F.element_at(info, F.col("pair") + 1)
    return df.withColumns({c: picked[c] for c in ("latest_version", "previous_version", "latest_week", "previous_week")})


def transition_matrix(counts: DataFrame, specs: Sequence[TransitionSpec], run_time: dt.datetime) -> DataFrame:
    """The full report: counts, outflow and inflow shares and the transition type.

    The counts are small (at most ``max_cardinality`` squared per variable); one
    shuffle by ``(pair, variable)`` serves both windows.
    """
    clustered = counts.repartition("pair", "variable")
    out_total = F.sum("count").over(Window.partitionBy("pair", "variable", "previous_value"))
    in_total = F.sum("count").over(Window.partitionBy("pair", "variable", "latest_value"))

    shaped = stamp_pairs(clustered, specs).select(
        "pair",
        "variable",
        "previous_value",
        "latest_value",
        "count",
        "latest_version",
        "previous_version",
        "latest_week",
        "previous_week",
        F.lit(run_time).cast("timestamp").alias("created_at"),
        share(F.col("count"), out_total, 2).alias("pct_of_previous"),
        transition_type(F.col("previous_value"), F.col("latest_value")).alias("transition_type"),
        share(F.col("count"), in_total, 2).alias("pct_of_latest"),
    )
    return shaped


def alignment_rows(rows: DataFrame, specs: Sequence[TransitionSpec], key: str, version_col: str = "version") -> DataFrame:
    """``(pair, key, variable, previous_value, latest_value)``, one row per pair or lone row.

    Copies of a pair are listed block by block, so a key with very many never forms one long array.
    """
    block, last = 10_000, F.col("count") - 1
    blocks = entity_pairs(rows, specs, key, version_col).withColumn("_start", F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.lit(block).cast("bigint"))))
    copies = blocks.withColumn("_copy", F.explode(F.sequence(F.col("_start"), F.least(F.col("_start") + block - 1, last))))
    return copies.select("pair", qcol(key), "variable", "previous_value", "latest_value")
