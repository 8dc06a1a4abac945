"""Expressions that turn cells into category text, shares, flags and labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category that stands for a null cell in drift reports. A real string equal to
# it merges with the nulls, as the weekly report has always done.
NULL_CATEGORY = "(null)"

SIGNIFICANT = "Significant Change"
NOT_SIGNIFICANT = "No Significant Change"


def qcol(name: str) -> Column:
    """Column reference that also resolves names with dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_text(name: str) -> Column:
    """The cell's SQL text form: true/false, yyyy-MM-dd, arrays as [a, b]; null stays null."""
    return qcol(name).cast("string")


def category(name: str) -> Column:
    """Category text of a cell for drift: null becomes ``(null)``."""
    return F.coalesce(as_text(name), F.lit(NULL_CATEGORY))


def share(count: Column, total: Column, digits: int) -> Column:
    """Percentage share ``100 * count / total`` rounded half up; null when total is 0.

    Multiplying first leaves one inexact step, so that shares halfway between two results round up.
    """
    return F.round(F.try_divide(F.lit(100) * count, total), digits)


def drift_flag(pct_diff: Column, threshold: float) -> Column:
    """``Significant Change`` when the absolute change is strictly above the threshold."""
    return F.when(F.abs(pct_diff) > F.lit(float(threshold)), F.lit(SIGNIFICANT)).otherwise(
        F.lit(NOT_SIGNIFICANT)
    )


def transition_type(previous: Column, latest: Column) -> Column:
    """Five-way label of a value pair; absent and null look the same."""
    return (
        F.when(previous.isNull() & latest.isNotNull(), F.lit("new_in_latest"))
        .when(previous.isNotNull() & latest.isNull(), F.lit("missing_in_latest"))
        .when(previous.isNull() & latest.isNull(), F.lit("both_null"))
        .when(previous == latest, F.lit("stayed"))
        .otherwise(F.lit("moved"))
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), ts))
