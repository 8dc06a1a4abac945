-- One entry per version with rows: its row count and its own column list.
SELECT s.version, CAST(count(*) AS BIGINT) AS rows, any_value(c.schema_columns) AS columns
FROM feature_snapshots s JOIN feature_commits c ON c.version = s.version
GROUP BY s.version
