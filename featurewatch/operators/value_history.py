"""Each entity's values over time, as unbroken runs of versions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewatch.functions.text import as_text, qcol

# Versions whose presence one number holds.
BITS = 62


def _bit(at: Column) -> Column:
    """The number with only the bit of place ``at`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), (at % BITS).cast("int"))


def value_intervals(
    rows: DataFrame,
    key: str,
    versions: Sequence[tuple[int, dt.date]],
    columns: Mapping[int, Sequence[str]],
    version_col: str = "version",
) -> DataFrame:
    """``(key, variable, value, first_version, last_version, first_week, last_week)`` per run.

    ``versions`` are in time order; a run ends where the next of them lacks the entity,
    the column or the value. Null is a value like others; rows without a key are left out.
    Every entity and value is reduced to the set of versions that hold it, however many rows repeat it.
    """
    names = sorted({c for v, _ in versions for c in columns[v]})
    numbers = [v for v, _ in versions]
    version = qcol(version_col)

    def cell(place: int, name: str):
        having = [at for at, v in enumerate(numbers, 1) if name in columns[v]]
        return F.when(F.col("_at").isin(having), F.struct(F.lit(place).alias("_var"), F.get("_values", F.lit(place)).alias("value")))

    known = F.array(*[F.lit(v).cast("bigint") for v in numbers])
    data = rows.where(version.isin(numbers) & qcol(key).isNotNull())
    # Rows are shuffled whole; their single values are then counted where they are.
    texts = data.select(
        qcol(key).alias("_key"), F.array_position(known, version.cast("bigint")).cast("int").alias("_at"), F.array(*map(as_text, names)).alias("_values")
    ).repartition("_key")
    cells = F.array(*[cell(i, c) for i, c in enumerate(names)])
    long = texts.select("_key", "_at", F.inline(cells)).where(F.col("_var").isNotNull())
    # One bit per version: numbers of fixed size are summed up without sorting the values.
    blocks = range(len(numbers) // BITS + 1)
    bits = [F.bit_or(F.when(F.floor(F.col("_at") / BITS) == k, _bit(F.col("_at"))).otherwise(F.lit(0).cast("bigint"))) for k in blocks]
    sets = long.groupBy("_key", "_var", "value").agg(*[c.alias(f"_bits{k}") for k, c in enumerate(bits)])
    places = F.array(*[F.when(F.col(f"_bits{at // BITS}").bitwiseAND(_bit(F.lit(at))) != 0, F.lit(at)) for at in range(1, len(numbers) + 1)])
    held = sets.select("_key", "_var", "value", F.array_compact(places).alias("_held"))
    # A run begins where the version before does not hold the value, and ends where the next does not.
    runs = held.withColumns({
        "first": F.filter("_held", lambda at: ~F.array_contains("_held", at - 1)),
        "last": F.filter("_held", lambda at: ~F.array_contains("_held", at + 1)),
    }).select("_key", "_var", "value", F.inline(F.arrays_zip("first", "last")))

    weeks = F.array(*[F.lit(day).cast("date") for _, day in versions])
    return runs.select(
        F.col("_key").alias(key),
        F.element_at(F.array(*[F.lit(c) for c in names]), F.col("_var") + 1).alias("variable"),
        "value",
        F.element_at(known, F.col("first")).alias("first_version"),
        F.element_at(known, F.col("last")).alias("last_version"),
        F.element_at(weeks, F.col("first")).alias("first_week"),
        F.element_at(weeks, F.col("last")).alias("last_week"),
    )
