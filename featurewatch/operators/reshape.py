"""Wide rows to long ``(ids..., variable, value)`` rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewatch.functions.text import as_text, qcol

# Above this many columns a generator over an array of structs plans and compiles
# faster than Spark's unpivot (an Expand with one projection per column).
UNPIVOT_MAX_COLUMNS = 100


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    values: dict[str, Column],
    variable_name: str = "variable",
    value_name: str = "value",
) -> DataFrame:
    """One output row per input row and entry of ``values`` (name -> expression of one type).

    Nulls are kept. Names may contain dots or backticks.
    """
    if not values:
        raise RuntimeError("nothing to reshape: no columns given")
    id_cols = [qcol(c) for c in ids]
    if len(values) <= UNPIVOT_MAX_COLUMNS:
        wide = df.select(*id_cols, *[expr.alias(name) for name, expr in values.items()])
        return wide.unpivot(id_cols, [qcol(n) for n in values], variable_name, value_name)
    entries = [F.struct(F.lit(name).alias(variable_name), expr.alias(value_name)) for name, expr in values.items()]
    return df.select(*id_cols, F.inline(F.array(*entries)))


def text_long(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], value_name: str = "value"
) -> DataFrame:
    """``(ids..., variable, value)`` with each cell's SQL text form; null stays null."""
    return to_long(df, ids, {c: as_text(c) for c in columns}, value_name=value_name)
