"""Why a category's share drifted: entities came or went, or their values were rewritten."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurewatch.functions.text import NULL_CATEGORY
from featurewatch.operators.transitions import TransitionSpec, entity_value_counts, spec_variables
from featurewatch.workspace import stored

CATEGORY = ["latest_version", "variable", "category"]


def _entity_cells(rows: DataFrame, specs: Sequence[TransitionSpec], key: str, version_col: str) -> DataFrame:
    """Rows per entity and category on both sides, with the entity's totals on each side."""
    latest = F.array(*[F.lit(s.pair.latest_version).cast("bigint") for s in specs])
    names = F.array(*[F.lit(v) for v in spec_variables(specs)])
    cells = entity_value_counts(rows, specs, key, version_col).select(
        F.element_at(latest, F.col("pair") + 1).alias("latest_version"),
        F.element_at(names, F.col("_var") + 1).alias("variable"),
        F.col(f"`{key}`").alias("_key"),
        F.coalesce("value", F.lit(NULL_CATEGORY)).alias("category"),
        "n_previous",
        "n_latest",
    )
    # Rows without a key never pair, so each of their categories is a group of its own.
    apart = F.when(F.col("_key").isNull(), F.col("category"))
    entity = Window.partitionBy("latest_version", "variable", "_key", apart)
    return cells.withColumns({"all_previous": F.sum("n_previous").over(entity), "all_latest": F.sum("n_latest").over(entity)})


def explain_drift(rows: DataFrame, flagged: DataFrame, specs: Sequence[TransitionSpec], key: str, version_col: str = "version") -> DataFrame:
    """``flagged`` drift rows with the entities behind them.

    ``entered`` and ``departed`` count rows of entities absent from the other side,
    ``changed`` is what remains of the change. ``counterpart`` is the category that most
    row pairs of the same entity came from (a gain) or went to (a loss).

    ``specs`` name each pair's flagged variables. Few categories of a variable can be
    flagged, so pairing only those with an entity's other values stays linear in the rows.
    """
    cells = stored(_entity_cells(rows, specs, key, version_col), "entity-categories")
    keyed = F.col("_key").isNotNull()
    totals = cells.groupBy(*CATEGORY).agg(
        F.sum(F.when(keyed & (F.col("all_previous") > 0), 0).otherwise(F.col("n_latest"))).alias("entered"),
        F.sum(F.when(keyed & (F.col("all_latest") > 0), 0).otherwise(F.col("n_previous"))).alias("departed"),
        F.sum(F.when(keyed, F.col("n_previous") * F.col("all_latest")).otherwise(0)).alias("pairs_from"),
    )

    paired = cells.where(keyed & (F.col("all_previous") > 0) & (F.col("all_latest") > 0))
    gained = F.col("pct_diff") > 0
    mine = paired.join(flagged.select(*CATEGORY, gained.alias("gained")), CATEGORY)
    others = paired.select(
        "latest_version", "variable", "_key", F.col("category").alias("other"),
        F.col("n_previous").alias("other_previous"), F.col("n_latest").alias("other_latest"),
    )
    moved = F.when(F.col("gained"), F.col("other_previous") * F.col("n_latest")).otherwise(F.col("n_previous") * F.col("other_latest"))
    moves = (
        mine.join(others, ["latest_version", "variable", "_key"])
        .where(F.col("other") != F.col("category"))
        .groupBy(*CATEGORY, "other")
        .agg(F.sum(moved).alias("moved"))
        .where(F.col("moved") > 0)
    )
    # The most pairs first, then the first category by code point.
    largest = moves.groupBy(*CATEGORY).agg(F.min(F.struct((-F.col("moved")).alias("less"), "other")).alias("_top"))
    found = (
        flagged.join(totals.drop("pairs_from"), CATEGORY, "left")
        .join(largest, CATEGORY, "left")
        .withColumns({"counterpart": F.col("_top.other"), "moved": F.coalesce(-F.col("_top.less"), F.lit(0))})
        .withColumn("_from", F.when(gained, F.col("counterpart")).otherwise(F.col("category")))
    )
    sources = totals.select("latest_version", "variable", F.col("category").alias("_from"), "pairs_from")
    return found.join(sources, ["latest_version", "variable", "_from"], "left").select(
        "latest_version", "previous_version", "variable", "category", "freq_diff", "pct_diff",
        F.col("entered").cast("bigint").alias("entered"),
        F.col("departed").cast("bigint").alias("departed"),
        (F.col("freq_diff") - F.col("entered") + F.col("departed")).cast("bigint").alias("changed"),
        "counterpart",
        F.col("moved").cast("bigint").alias("moved"),
        F.when(F.col("counterpart").isNotNull(), F.round(F.lit(100.0) * F.col("moved") / F.col("pairs_from"), 2)).alias("moved_pct"),
    )
