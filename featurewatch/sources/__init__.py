"""Readers for the feature table, its commit log and stored monitoring tables."""

from featurewatch.sources.tables import Tables, load_tables
from featurewatch.sources.versions import FeatureTable, SnapshotPair

__all__ = ["FeatureTable", "SnapshotPair", "Tables", "load_tables"]
