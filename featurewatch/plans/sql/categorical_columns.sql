-- Columns of ranks 1 and 2 whose larger exact per-side distinct count is at least 2 and below 20.
WITH days AS (
    SELECT CAST(timezone('UTC', committed_at) AS DATE) AS d, version FROM feature_commits
), cal AS (
    SELECT d, max(version) AS version FROM days WHERE isodow(d) = 1 GROUP BY d
), ranked AS (
    SELECT d, version, row_number() OVER (ORDER BY d DESC) AS rnk FROM cal
), pair AS (
    SELECT l.version AS lv, p.version AS pv, l.d AS lw, p.d AS pw
    FROM ranked l JOIN ranked p ON l.rnk = 1 AND p.rnk = 2
), lcols AS (
    SELECT unnest(schema_columns) AS name FROM feature_commits WHERE version = (SELECT lv FROM pair)
), pcols AS (
    SELECT unnest(schema_columns) AS name FROM feature_commits WHERE version = (SELECT pv FROM pair)
), cand AS (
    SELECT name FROM lcols WHERE name IN (SELECT name FROM pcols) AND name <> 'customer_id'
), long AS (
    UNPIVOT (
        SELECT version, COLUMNS(* EXCLUDE (version))::VARCHAR FROM feature_snapshots
        WHERE version IN (SELECT lv FROM pair UNION ALL SELECT pv FROM pair)
    ) ON COLUMNS(* EXCLUDE (version)) INTO NAME variable VALUE val
), n AS (
    SELECT c.name AS variable,
           count(DISTINCT l.val) FILTER (WHERE l.version = (SELECT lv FROM pair)) AS dl,
           count(DISTINCT l.val) FILTER (WHERE l.version = (SELECT pv FROM pair)) AS dp
    FROM cand c LEFT JOIN long l ON l.variable = c.name GROUP BY c.name
)
SELECT variable AS column_name, CAST(greatest(dl, dp) AS BIGINT) AS distinct_max
FROM n WHERE greatest(dl, dp) >= 2 AND greatest(dl, dp) < 20
