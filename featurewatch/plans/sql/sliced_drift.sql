-- Drift of the monitored columns other than hh_region within each hh_region slice, ranks 1 and 2.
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
      AND name NOT IN ('customer_id', 'household_id', 'hh_region')
      AND name IN (SELECT name FROM pcols)
), long AS (
    SELECT * FROM (
        SELECT version, coalesce(CAST(hh_region AS VARCHAR), '(null)') AS _slice,
               COLUMNS(* EXCLUDE (version))::VARCHAR FROM feature_snapshots
        WHERE version IN (SELECT lv FROM pair UNION ALL SELECT pv FROM pair)
    ) UNPIVOT INCLUDE NULLS (val FOR variable IN (COLUMNS(* EXCLUDE (version, _slice))))
), tot AS (
    SELECT coalesce(CAST(hh_region AS VARCHAR), '(null)') AS _slice,
           count(*) FILTER (WHERE version = (SELECT lv FROM pair)) AS tl,
           count(*) FILTER (WHERE version = (SELECT pv FROM pair)) AS tp
    FROM feature_snapshots WHERE version IN (SELECT lv FROM pair UNION ALL SELECT pv FROM pair) GROUP BY 1
), c AS (
    SELECT _slice, variable, coalesce(val, '(null)') AS category,
           count(*) FILTER (WHERE version = (SELECT lv FROM pair)) AS fl,
           count(*) FILTER (WHERE version = (SELECT pv FROM pair)) AS fp
    FROM long WHERE variable IN (SELECT name FROM mon) GROUP BY ALL
), s AS (
    SELECT c.*,
           CASE WHEN tl > 0 THEN CAST(round(CAST(CAST(100 * fl / tl AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) END AS pl,
           CASE WHEN tp > 0 THEN CAST(round(CAST(CAST(100 * fp / tp AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) END AS pp
    FROM c JOIN tot USING (_slice)
), d AS (
    SELECT s.*, CAST(round(CAST(CAST(pl - pp AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS pd FROM s
)
SELECT _slice AS slice, variable, category, CAST(fl AS BIGINT) AS freq_latest, CAST(fp AS BIGINT) AS freq_previous,
       pl AS pct_latest, pp AS pct_previous, pd AS pct_diff,
       CASE WHEN abs(pd) > 5.0 THEN 'Significant Change' ELSE 'No Significant Change' END AS drift_flag
FROM d
