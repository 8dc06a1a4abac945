"""Result tables kept under catalog names, so that dashboards read them by name.

They follow the rules of the path-based tables: a summary or transition table is
replaced whole, a history is upserted by its groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from featurewatch.functions.text import qcol
from featurewatch.sinks.tables import GROUP_KEYS


def replace_named_table(df: DataFrame, name: str, cluster_by: Sequence[str] = ()) -> None:
    """Replace the named table's rows and schema, creating it if missing."""
    if cluster_by:
        df = df.hint("rebalance", *cluster_by)
    df.write.format("parquet").mode("overwrite").saveAsTable(name)


def upsert_named_groups(df: DataFrame, name: str, keys: Sequence[str] = GROUP_KEYS) -> None:
    """Replace the groups that ``df`` carries, creating the table if missing. New columns are added."""
    spark = df.sparkSession
    df = df.hint("rebalance", *keys)
    if not spark.catalog.tableExists(name):
        # The table keeps this option, so later inserts replace only the groups they carry.
        df.write.format("parquet").partitionBy(*keys).option("partitionOverwriteMode", "dynamic").saveAsTable(name)
        return
    known = spark.table(name).columns
    added = [field for field in df.schema.fields if field.name not in known]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({T.StructType(added).toDDL()})")
    df.select(*[qcol(c) for c in spark.table(name).columns]).write.insertInto(name, overwrite=True)
