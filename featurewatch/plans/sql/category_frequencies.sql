-- Histogram of the monitored columns of Monday rank 1, nulls as (null).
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
), mon AS (
    SELECT name FROM lcols
    WHERE (starts_with(name, 'hh_') OR starts_with(name, 'ind_'))
      AND NOT (ends_with(name, '_value') OR ends_with(name, '_scr'))
      AND name NOT IN ('customer_id', 'household_id')
      AND name IN (SELECT name FROM pcols)
), long AS (
    SELECT * FROM (
        SELECT COLUMNS(* EXCLUDE (version))::VARCHAR FROM feature_snapshots WHERE version = (SELECT lv FROM pair)
    ) UNPIVOT INCLUDE NULLS (val FOR variable IN (COLUMNS(*)))
), tot AS (
    SELECT count(*) AS t FROM feature_snapshots WHERE version = (SELECT lv FROM pair)
), h AS (
    SELECT variable, coalesce(val, '(null)') AS category, count(*) AS freq FROM long
    WHERE variable IN (SELECT name FROM mon) GROUP BY ALL
)
SELECT variable, category, CAST(freq AS BIGINT) AS freq,
       CAST(round(CAST(CAST(100 * freq / t AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS pct
FROM h, tot
