-- Rows, distinct non-null customers and keyless rows per version with rows.
SELECT s.version, c.committed_at, count(*) AS rows, count(DISTINCT s.customer_id) AS customers,
       count(*) FILTER (WHERE s.customer_id IS NULL) AS null_keys
FROM feature_snapshots s LEFT JOIN feature_commits c ON c.version = s.version
GROUP BY s.version, c.committed_at
