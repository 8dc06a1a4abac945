-- Null cells of each monitored column on both sides of ranks 1 and 2.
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
    SELECT unnest(schema_columns) AS name, generate_subscripts(schema_columns, 1) AS pos
    FROM feature_commits WHERE version = (SELECT lv FROM pair)
), pcols AS (
    SELECT unnest(schema_columns) AS name FROM feature_commits WHERE version = (SELECT pv FROM pair)
), mon AS (
    SELECT name, pos FROM lcols
    WHERE (starts_with(name, 'hh_') OR starts_with(name, 'ind_'))
      AND NOT (ends_with(name, '_value') OR ends_with(name, '_scr'))
      AND name NOT IN ('customer_id', 'household_id')
      AND name IN (SELECT name FROM pcols)
), long AS (
    SELECT * FROM (
        SELECT version, COLUMNS(* EXCLUDE (version))::VARCHAR FROM feature_snapshots
        WHERE version IN (SELECT lv FROM pair UNION ALL SELECT pv FROM pair)
    ) UNPIVOT INCLUDE NULLS (val FOR variable IN (COLUMNS(* EXCLUDE (version))))
), tot AS (
    SELECT count(*) FILTER (WHERE version = (SELECT lv FROM pair)) AS tl,
           count(*) FILTER (WHERE version = (SELECT pv FROM pair)) AS tp FROM feature_snapshots
), n AS (
    SELECT variable,
           count(*) FILTER (WHERE val IS NULL AND version = (SELECT lv FROM pair)) AS nl,
           count(*) FILTER (WHERE val IS NULL AND version = (SELECT pv FROM pair)) AS np
    FROM long WHERE variable IN (SELECT name FROM mon) GROUP BY variable
), s AS (
    SELECT variable, nl, np,
           CAST(round(CAST(CAST(100 * nl / tl AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS pl,
           CAST(round(CAST(CAST(100 * np / tp AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS pp
    FROM n, tot
)
SELECT variable, CAST(nl AS BIGINT) AS nulls_latest, CAST(np AS BIGINT) AS nulls_previous,
       pl AS pct_null_latest, pp AS pct_null_previous,
       CAST(round(CAST(CAST(pl - pp AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS pct_null_diff
FROM s
