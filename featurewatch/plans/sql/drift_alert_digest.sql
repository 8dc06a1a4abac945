-- Flagged categories of ranks 1 and 2 with the number of directly preceding stored weeks
-- (repaired history, before the current week) that flagged them too.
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
        SELECT version, COLUMNS(* EXCLUDE (version))::VARCHAR FROM feature_snapshots
        WHERE version IN (SELECT lv FROM pair UNION ALL SELECT pv FROM pair)
    ) UNPIVOT INCLUDE NULLS (val FOR variable IN (COLUMNS(* EXCLUDE (version))))
), cats AS (
    SELECT version, variable, coalesce(val, '(null)') AS category FROM long
    WHERE variable IN (SELECT name FROM mon)
), hl AS (
    SELECT variable, category, count(*) AS n FROM cats WHERE version = (SELECT lv FROM pair) GROUP BY ALL
), hp AS (
    SELECT variable, category, count(*) AS n FROM cats WHERE version = (SELECT pv FROM pair) GROUP BY ALL
), tot AS (
    SELECT count(*) FILTER (WHERE version = (SELECT lv FROM pair)) AS tl,
           count(*) FILTER (WHERE version = (SELECT pv FROM pair)) AS tp
    FROM feature_snapshots
), j AS (
    SELECT coalesce(hl.variable, hp.variable) AS variable, coalesce(hl.category, hp.category) AS category,
           coalesce(hl.n, 0) AS freq_latest, coalesce(hp.n, 0) AS freq_previous
    FROM hl FULL OUTER JOIN hp ON hl.variable = hp.variable AND hl.category = hp.category
), shares AS (
    SELECT j.*,
           CAST(round(CAST(CAST(100 * freq_latest / tl AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS pct_latest,
           CAST(round(CAST(CAST(100 * freq_previous / tp AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS pct_previous
    FROM j, tot
), diffs AS (
    SELECT shares.*,
           CAST(round(CAST(CAST(pct_latest - pct_previous AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS pct_diff
    FROM shares
), report AS (
SELECT category, CAST(freq_latest AS BIGINT) AS freq_latest, CAST(freq_previous AS BIGINT) AS freq_previous,
       pct_latest, pct_previous, CAST(freq_latest - freq_previous AS BIGINT) AS freq_diff, pct_diff,
       CASE WHEN abs(pct_diff) > 5.0 THEN 'Significant Change' ELSE 'No Significant Change' END AS drift_flag,
       variable, CAST(lv AS BIGINT) AS latest_version, CAST(pv AS BIGINT) AS previous_version,
       lw AS latest_week, pw AS previous_week
FROM diffs, pair
), newest AS (
    SELECT variable, latest_version, max(run_timestamp) AS t FROM drift_history GROUP BY ALL
), repaired AS (
    SELECT DISTINCT h.* FROM drift_history h
    JOIN newest n ON h.variable = n.variable AND h.latest_version = n.latest_version AND h.run_timestamp = n.t
    WHERE h.latest_week < (SELECT lw FROM pair)
), weeks AS (
    SELECT variable, latest_week, row_number() OVER (PARTITION BY variable ORDER BY latest_week DESC) AS back
    FROM (SELECT DISTINCT variable, latest_week FROM repaired)
), cur AS (
    SELECT * FROM report WHERE drift_flag = 'Significant Change'
), hits AS (
    SELECT DISTINCT c.variable, c.category, w.back FROM cur c
    JOIN repaired r ON r.variable = c.variable AND r.category = c.category AND r.drift_flag = 'Significant Change'
    JOIN weeks w ON w.variable = r.variable AND w.latest_week = r.latest_week
), streak AS (
    SELECT variable, category, count(*) AS k FROM (
        SELECT *, row_number() OVER (PARTITION BY variable, category ORDER BY back) AS i FROM hits
    ) WHERE back = i GROUP BY ALL
)
SELECT c.variable, c.category, c.pct_diff, c.freq_latest, c.freq_previous,
       CAST(coalesce(s.k, 0) AS INTEGER) AS weeks_before
FROM cur c LEFT JOIN streak s ON s.variable = c.variable AND s.category = c.category
