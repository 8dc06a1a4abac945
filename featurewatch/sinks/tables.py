"""Path-based Parquet tables for summaries, transitions and histories.

* A summary or transition table is replaced whole, rows and schema.
* A history is partitioned by its replacement key ``(latest_version, variable)``
  and upserted with dynamic partition overwrite: a write replaces exactly the
  groups it carries and leaves every other group untouched. Repeating a write
  gives the same table, so reruns and restarts never duplicate a group. A stop
  during the final rename can only affect groups of that write, which the rerun
  writes again. One writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from featurewatch.functions.text import qcol

GROUP_KEYS = ("latest_version", "variable")
_KEY_TYPES = {"latest_version": T.LongType(), "variable": T.StringType(), "version": T.LongType()}


def overwrite_table(df: DataFrame, path: str, cluster_by: Sequence[str] = ()) -> None:
    """Replace the table's rows and schema; optionally cluster stored rows by columns.

    Clustering uses a rebalance: rows of one value share files, while adaptive
    execution splits a value too large for one task and merges small ones.
    """
    if cluster_by:
        df = df.hint("rebalance", *cluster_by)
    df.write.mode("overwrite").parquet(path)


def upsert_groups(df: DataFrame, path: str, keys: Sequence[str] = GROUP_KEYS) -> None:
    """Replace the stored groups ``df`` carries, creating the table if missing.

    New columns are admitted; older files read them as null. Rows are rebalanced
    by the group keys, so each group is written by few tasks (few files) and a
    very large group is still split across tasks.
    """
    _replace_groups(df.hint("rebalance", *keys), path, keys)


def add_batch(df: DataFrame, path: str) -> None:
    """Store one batch of rows under its ``batch_id``, in place of what it wrote before.

    Each task writes the rows it has read. Rebalancing by the id would bring all rows together.
    """
    _replace_groups(df, path, ["batch_id"])


def _replace_groups(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    df.write.partitionBy(*keys).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_grouped_table(
    spark: SparkSession, path: str, columns: Sequence[str], keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Read a grouped table with its columns in ``columns`` order, then any added ones.

    Partition values are read with their stored types, never inferred from text.
    """
    inferred = spark.read.option("mergeSchema", "true").parquet(path).schema
    data_fields = [f for f in inferred.fields if f.name not in keys]
    key_fields = [T.StructField(k, _KEY_TYPES.get(k, T.StringType()), True) for k in keys]
    schema = T.StructType(data_fields + key_fields)
    df = spark.read.schema(schema).option("mergeSchema", "true").parquet(path)
    extra = [f.name for f in data_fields if f.name not in columns]
    return df.select(*[qcol(c) for c in columns], *[qcol(c) for c in extra])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
