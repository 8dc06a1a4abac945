-- Per logged version with rows: rows changed after the commit, rows with no change time.
SELECT s.version,
       CAST(count(*) FILTER (WHERE s.updated_at > c.committed_at) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE s.updated_at IS NULL) AS BIGINT) AS null_updated,
       max(CASE WHEN s.updated_at > c.committed_at
                THEN (epoch_us(s.updated_at) - epoch_us(c.committed_at)) / 3600000000.0 END) AS max_delay_hours
FROM feature_snapshots s JOIN feature_commits c ON c.version = s.version
GROUP BY s.version
