"""Distinct counts over any range of weeks, answered from stored summaries.

A summary is a HyperLogLog sketch of one column in one week. Sketches of several weeks
merge without counting a value twice, so a range needs no feature rows. Each week is stored
by itself; adding one leaves the others as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewatch.functions.text import qcol
from featurewatch.operators.reshape import to_long
from featurewatch.sinks.tables import upsert_groups

# Base-2 logarithm of a sketch's registers: a standard error of about 0.8 %, and some kilobytes.
SKETCH_SIZE = 14

SUMMARIES = "variable string, summary binary, week date"


def add_week(rows: DataFrame, columns: list[str], week: dt.date, path: str) -> None:
    """Store one summary per column of the week's rows, replacing only that week's."""
    # Hashes tell values apart as SQL does: by type, with NaN equal to itself and 0.0 to -0.0.
    hashed = to_long(rows, [], {c: F.when(qcol(c).isNotNull(), F.xxhash64(qcol(c))) for c in columns})
    summaries = hashed.groupBy("variable").agg(F.hll_sketch_agg("value", F.lit(SKETCH_SIZE)).alias("summary"))
    upsert_groups(summaries.withColumn("week", F.lit(week)), path, keys=("week",))


def distinct_in_ranges(spark: SparkSession, path: str, ranges: DataFrame | None = None) -> DataFrame:
    """``first_week, last_week, variable, distinct_values`` for ``ranges``, or for every range of stored weeks."""
    summaries = spark.read.schema(SUMMARIES).parquet(path)
    weeks = summaries.select("week").distinct()
    if ranges is None:
        ranges = weeks.select(F.col("week").alias("first_week")).join(weeks.select(F.col("week").alias("last_week")), F.col("first_week") <= F.col("last_week"))
    covered = ranges.join(summaries, F.col("week").between(F.col("first_week"), F.col("last_week")))
    merged = covered.groupBy("first_week", "last_week", "variable").agg(F.hll_union_agg("summary").alias("summary"))
    return merged.select("first_week", "last_week", "variable", F.hll_sketch_estimate("summary").alias("distinct_values"))
