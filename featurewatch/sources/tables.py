"""Load the monitoring inputs from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from featurewatch.settings import DEFAULT, MonitorSettings
from featurewatch.sources.versions import FeatureTable


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass
class Tables:
    """The three inputs: feature versions, their commit log and the stored drift history."""

    spark: SparkSession
    folder: str
    settings: MonitorSettings = DEFAULT

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, name))

    @property
    def commits(self) -> DataFrame:
        return self.read("feature_commits")

    @property
    def snapshots(self) -> DataFrame:
        return self.read("feature_snapshots")

    @property
    def history(self) -> DataFrame:
        return self.read("drift_history")

    @property
    def snapshots_path(self) -> str:
        return table_path(self.folder, "feature_snapshots")

    def feature_table(self) -> FeatureTable:
        return FeatureTable(self.snapshots, self.commits, self.settings)


def load_tables(spark: SparkSession, folder: str, settings: MonitorSettings = DEFAULT) -> Tables:
    return Tables(spark, folder, settings)
