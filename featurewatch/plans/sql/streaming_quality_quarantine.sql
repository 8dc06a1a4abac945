-- Bad rows per version and first matching reason: null key, null change time, more than
-- 24 hours late against the version's commit, version missing from the log.
WITH tagged AS (
    SELECT s.version,
           CASE WHEN s.customer_id IS NULL THEN 'null_key'
                WHEN s.updated_at IS NULL THEN 'null_updated'
                WHEN s.updated_at > c.committed_at + INTERVAL 24 HOURS THEN 'late'
                WHEN c.committed_at IS NULL THEN 'unlogged' END AS reason
    FROM feature_snapshots s LEFT JOIN feature_commits c ON c.version = s.version
)
SELECT version, reason, CAST(count(*) AS BIGINT) AS rows FROM tagged WHERE reason IS NOT NULL GROUP BY ALL
