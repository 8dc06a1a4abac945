"""Small feature tables built inside tests. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from featurewatch.sources.versions import FeatureTable

COMMIT_SCHEMA = "version bigint, committed_at timestamp, operation string, schema_columns array<string>"


def feature_table(
    spark: SparkSession,
    schema: str,
    versions: dict[int, list[tuple]],
    commits: dict[int, dt.datetime],
    schemas: dict[int, list[str]] | None = None,
) -> FeatureTable:
    """A feature table with the given rows per version and commit times."""
    struct = T._parse_datatype_string(schema)
    names = [f.name for f in struct.fields]
    rows = [(v, *r) for v, rs in versions.items() for r in rs]
    snap_schema = T.StructType([T.StructField("version", T.LongType())] + struct.fields)
    snapshots = spark.createDataFrame(rows, snap_schema)
    log = [(v, ts, "WRITE", (schemas or {}).get(v, names)) for v, ts in commits.items()]
    return FeatureTable(snapshots, spark.createDataFrame(log, COMMIT_SCHEMA))


def mondays(*versions: int, start: dt.datetime = dt.datetime(2024, 1, 1, 6)) -> dict[int, dt.datetime]:
    """Commit times one week apart, all on Mondays, in version order."""
    return {v: start + dt.timedelta(weeks=i) for i, v in enumerate(versions)}
