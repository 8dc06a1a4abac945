"""Writers for the monitoring tables."""

from featurewatch.sinks.tables import GROUP_KEYS, overwrite_table, read_grouped_table, upsert_groups

__all__ = ["GROUP_KEYS", "overwrite_table", "read_grouped_table", "upsert_groups"]
