-- Households of Monday rank 1 with two or more distinct values of a household column.
WITH days AS (
    SELECT CAST(timezone('UTC', committed_at) AS DATE) AS d, version FROM feature_commits
), cal AS (
    SELECT d, max(version) AS version FROM days WHERE isodow(d) = 1 GROUP BY d
), ranked AS (
    SELECT d, version, row_number() OVER (ORDER BY d DESC) AS rnk FROM cal
), pair AS (
    SELECT l.version AS lv, p.version AS pv, l.d AS lw, p.d AS pw
    FROM ranked l JOIN ranked p ON l.rnk = 1 AND p.rnk = 2
), hh AS (
    SELECT unnest(schema_columns) AS name FROM feature_commits WHERE version = (SELECT lv FROM pair)
), long AS (
    SELECT * FROM (
        SELECT household_id AS _h, COLUMNS(lambda c: c LIKE 'hh!_%' ESCAPE '!')::VARCHAR FROM feature_snapshots
        WHERE version = (SELECT lv FROM pair) AND household_id IS NOT NULL
    ) UNPIVOT (val FOR variable IN (COLUMNS(* EXCLUDE (_h))))
), members AS (
    SELECT household_id AS _h, count(DISTINCT customer_id) AS members FROM feature_snapshots
    WHERE version = (SELECT lv FROM pair) AND household_id IS NOT NULL GROUP BY household_id
)
SELECT l._h AS household_id, l.variable, CAST(count(DISTINCT l.val) AS BIGINT) AS distinct_values,
       CAST(m.members AS BIGINT) AS members
FROM long l JOIN members m ON m._h = l._h
WHERE l.variable IN (SELECT name FROM hh)
GROUP BY l._h, l.variable, m.members HAVING count(DISTINCT l.val) >= 2
