"""Weekly drift and transition monitoring of a versioned feature table on Spark."""

from featurewatch.settings import DEFAULT, MonitorSettings
from featurewatch.sources.tables import Tables, load_tables
from featurewatch.sources.versions import FeatureTable, SnapshotPair

__all__ = ["DEFAULT", "FeatureTable", "MonitorSettings", "SnapshotPair", "Tables", "load_tables"]
__version__ = "0.1.0"
