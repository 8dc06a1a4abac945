-- Commit-log issues per version (details are free text and left out here).
WITH w AS (
    SELECT version, committed_at, schema_columns,
           lag(version) OVER (ORDER BY version) AS pv, lag(committed_at) OVER (ORDER BY version) AS pt,
           lag(schema_columns) OVER (ORDER BY version) AS ps
    FROM feature_commits
), data AS (SELECT DISTINCT version FROM feature_snapshots)
SELECT version, 'time_goes_back' AS issue FROM w WHERE committed_at < pt
UNION ALL SELECT version, 'schema_changed' FROM w WHERE pv IS NOT NULL AND schema_columns <> ps
UNION ALL SELECT version, 'no_rows' FROM feature_commits WHERE version NOT IN (SELECT version FROM data)
UNION ALL SELECT version, 'unlogged' FROM data WHERE version NOT IN (SELECT version FROM feature_commits)
