"""Columns that a new version delivers under another name, recognised by their values.

Two columns are as similar as their distributions overlap: for each value, the smaller of
its two shares of the non-null rows counts. Columns meet where they have a value in common,
so only such pairs are compared. Each side is first reduced to the counts of its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewatch.operators.reshape import text_long

MIN_SIMILARITY = 0.5


def _value_shares(rows: DataFrame, name: str) -> DataFrame:
    """``value, <name>, share``: each value's share of its column's non-null rows."""
    counts = text_long(rows, [], rows.columns).where(F.col("value").isNotNull()).groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("variable").agg(F.sum("n").alias("total"))
    return counts.join(totals, "variable").select("value", F.col("variable").alias(name), (F.col("n") / F.col("total")).alias(f"{name}_share"))


def column_similarities(old: DataFrame, new: DataFrame) -> DataFrame:
    """``old_name, new_name, similarity`` of every two columns that share a value."""
    both = _value_shares(old, "old_name").join(_value_shares(new, "new_name"), "value")
    return both.groupBy("old_name", "new_name").agg(F.sum(F.least("old_name_share", "new_name_share")).alias("similarity"))


def match_columns(old: DataFrame, new: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Columns that are each other's most similar, whatever their names; ties take the first name by code point."""
    found = column_similarities(old, new).where(F.col("similarity") >= min_similarity)

    def best(side: str, other: str) -> DataFrame:
        first = F.min(F.struct(-F.round("similarity", 9), other))
        return found.groupBy(side).agg(first[other].alias(other))

    return found.join(best("old_name", "new_name"), ["old_name", "new_name"], "left_semi").join(best("new_name", "old_name"), ["old_name", "new_name"], "left_semi")
