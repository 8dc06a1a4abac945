-- Customers in both versions of ranks 1 and 2, in one only, and keyless rows per side.
WITH days AS (
    SELECT CAST(timezone('UTC', committed_at) AS DATE) AS d, version FROM feature_commits
), cal AS (
    SELECT d, max(version) AS version FROM days WHERE isodow(d) = 1 GROUP BY d
), ranked AS (
    SELECT d, version, row_number() OVER (ORDER BY d DESC) AS rnk FROM cal
), pair AS (
    SELECT l.version AS lv, p.version AS pv, l.d AS lw, p.d AS pw
    FROM ranked l JOIN ranked p ON l.rnk = 1 AND p.rnk = 2
), ids AS (
    SELECT DISTINCT version, customer_id FROM feature_snapshots
    WHERE customer_id IS NOT NULL AND version IN (SELECT lv FROM pair UNION ALL SELECT pv FROM pair)
), l AS (SELECT customer_id FROM ids WHERE version = (SELECT lv FROM pair)),
p AS (SELECT customer_id FROM ids WHERE version = (SELECT pv FROM pair))
SELECT 'both' AS status, CAST(count(*) AS BIGINT) AS customers FROM l JOIN p USING (customer_id)
UNION ALL SELECT 'latest_only', count(*) FROM l WHERE customer_id NOT IN (SELECT customer_id FROM p)
UNION ALL SELECT 'previous_only', count(*) FROM p WHERE customer_id NOT IN (SELECT customer_id FROM l)
UNION ALL SELECT 'null_key_latest', count(*) FROM feature_snapshots
    WHERE customer_id IS NULL AND version = (SELECT lv FROM pair)
UNION ALL SELECT 'null_key_previous', count(*) FROM feature_snapshots
    WHERE customer_id IS NULL AND version = (SELECT pv FROM pair)
