"""Operators over the stored drift history.

The history holds groups of drift rows keyed by ``(variable, latest_version)``.
A rerun replaces whole groups; earlier non-idempotent runs may have left groups
appended twice, which :func:`repair_history` undoes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurewatch.functions.text import SIGNIFICANT, qcol
from featurewatch.operators.drift import DRIFT_COLUMNS

GROUP = ["variable", "latest_version"]

# Raw metadata tables (such as the commit log) are broadcast only below this size.
BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a raw metadata table after checking its size; otherwise leave the join to Spark.

    The check is a separate small job, so it is meant for tables that are cheap to
    read twice. Joins against aggregated key sets stay plain: adaptive execution
    measures their shuffle output and broadcasts them only when it is small.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def merge_history(history: DataFrame, run: DataFrame, groups: dict[int, Sequence[str]] | None = None) -> DataFrame:
    """Stored rows of groups the run does not replace, with multiplicity, plus the run's rows.

    ``groups`` (latest version to variables) names the run's groups when the caller
    knows them, which turns the replacement into a filter; otherwise the run's
    distinct keys are anti-joined.
    """
    if groups is not None:
        kept = history.where(~group_filter(groups))
    else:
        kept = history.join(run.select(*GROUP).distinct(), GROUP, "left_anti")
    return kept.unionByName(run, allowMissingColumns=True)


def group_filter(groups: dict[int, Sequence[str]]) -> Column:
    """Rows whose ``(latest_version, variable)`` is among ``groups``."""
    cond = F.lit(False)
    for version, variables in groups.items():
        cond = cond | ((F.col("latest_version") == F.lit(version)) & F.col("variable").isin(list(variables)))
    return cond


def repair_history(history: DataFrame) -> DataFrame:
    """Keep one copy of each row of the newest run of every group.

    Newest run times (one row per group) are joined back rather than taken from a
    window, so a large group is never gathered into one task.
    """
    newest = history.groupBy(*GROUP).agg(F.max("run_timestamp").alias("run_timestamp"))
    latest_runs = history.join(newest, [*GROUP, "run_timestamp"], "left_semi")
    return latest_runs.dropDuplicates().select(*[qcol(c) for c in history.columns])


def latest_per_variable(history: DataFrame) -> DataFrame:
    """Each variable's group with the highest ``latest_version``."""
    newest = history.groupBy("variable").agg(F.max("latest_version").alias("latest_version"))
    return history.join(newest, GROUP, "left_semi")


def trend_by_variable(history: DataFrame) -> DataFrame:
    """Per variable and week: categories, flagged categories and the largest absolute change."""
    return history.groupBy("variable", "latest_week").agg(
        F.max("latest_version").alias("latest_version"),
        F.count_distinct("category").alias("categories"),
        F.count_distinct(F.when(F.col("drift_flag") == SIGNIFICANT, F.col("category"))).alias("flagged"),
        F.max(F.abs("pct_diff")).alias("max_abs_pct_diff"),
    )


def flag_streaks(history: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Runs of consecutive weeks (of the variable's own weeks) in which a category was flagged.

    Weeks are numbered per variable with a dense rank over the variable's distinct
    weeks (a small table); flagged weeks of a category then form a streak when
    ``week_number - row_number`` stays constant.
    """
    weeks = history.select("variable", "latest_week").distinct()
    numbered = weeks.withColumn(
        "week_no", F.row_number().over(Window.partitionBy("variable").orderBy("latest_week"))
    )
    flagged = (
        history.where(F.col("drift_flag") == SIGNIFICANT)
        .select("variable", "category", "latest_week")
        .distinct()
        .join(numbered, ["variable", "latest_week"])
    )
    run_id = F.col("week_no") - F.row_number().over(Window.partitionBy("variable", "category").orderBy("week_no"))
    streaks = flagged.withColumn("_run", run_id).groupBy("variable", "category", "_run").agg(
        F.min("latest_week").alias("first_week"),
        F.max("latest_week").alias("last_week"),
        F.count(F.lit(1)).cast("int").alias("weeks"),
    )
    return streaks.where(F.col("weeks") >= min_weeks).drop("_run")


def flagged_weeks_before(current: DataFrame, history: DataFrame) -> DataFrame:
    """For each current flagged row, how many directly preceding stored weeks flagged it too.

    ``history`` holds only weeks before the current one. Weeks are the variable's
    own distinct weeks, newest first; counting stops at the first week where the
    category is not flagged (or absent).
    """
    weeks = history.select("variable", "latest_week").distinct()
    back = weeks.withColumn(
        "back_no", F.row_number().over(Window.partitionBy("variable").orderBy(F.col("latest_week").desc()))
    )
    flagged = (
        history.where(F.col("drift_flag") == SIGNIFICANT)
        .select("variable", "category", "latest_week")
        .distinct()
        .join(back, ["variable", "latest_week"])
        .join(current.select("variable", "category"), ["variable", "category"], "left_semi")
    )
    # Consecutive from the newest week: back_no equals its rank among flagged weeks.
    ranked = flagged.withColumn(
        "_k", F.row_number().over(Window.partitionBy("variable", "category").orderBy("back_no"))
    )
    streak = ranked.where(F.col("back_no") == F.col("_k")).groupBy("variable", "category").agg(
        F.count(F.lit(1)).cast("int").alias("weeks_before")
    )
    return current.join(streak, ["variable", "category"], "left").withColumn(
        "weeks_before", F.coalesce(F.col("weeks_before"), F.lit(0))
    )


def drift_columns(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return df.select(*DRIFT_COLUMNS, *extra)
