-- History after four runs: 24 against 22 (all columns), 28 against 26 twice, then 28 against 24
-- for hh_segment only. Each run replaces the (variable, latest_version) groups it produces.
WITH r1 AS (
-- Drift of the two newest Mondays on or before 2024-11-25.
WITH days AS (
    SELECT CAST(timezone('UTC', committed_at) AS DATE) AS d, version FROM feature_commits
), cal AS (
    SELECT d, max(version) AS version FROM days WHERE isodow(d) = 1 AND d <= DATE '2024-11-25' GROUP BY d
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
)
SELECT category, CAST(freq_latest AS BIGINT) AS freq_latest, CAST(freq_previous AS BIGINT) AS freq_previous,
       pct_latest, pct_previous, CAST(freq_latest - freq_previous AS BIGINT) AS freq_diff, pct_diff,
       CASE WHEN abs(pct_diff) > 5.0 THEN 'Significant Change' ELSE 'No Significant Change' END AS drift_flag,
       variable, CAST(lv AS BIGINT) AS latest_version, CAST(pv AS BIGINT) AS previous_version,
       lw AS latest_week, pw AS previous_week
FROM diffs, pair
), r2 AS (
-- Drift of Monday ranks 1 and 2 at threshold 5.0, written join-first: one histogram per side,
-- then a full outer join on (variable, category).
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
)
SELECT category, CAST(freq_latest AS BIGINT) AS freq_latest, CAST(freq_previous AS BIGINT) AS freq_previous,
       pct_latest, pct_previous, CAST(freq_latest - freq_previous AS BIGINT) AS freq_diff, pct_diff,
       CASE WHEN abs(pct_diff) > 5.0 THEN 'Significant Change' ELSE 'No Significant Change' END AS drift_flag,
       variable, CAST(lv AS BIGINT) AS latest_version, CAST(pv AS BIGINT) AS previous_version,
       lw AS latest_week, pw AS previous_week
FROM diffs, pair
), r4 AS (
SELECT * FROM (
-- Drift of Monday ranks 1 and 2 at threshold 5.0, written join-first: one histogram per side,
-- then a full outer join on (variable, category).
WITH days AS (
    SELECT CAST(timezone('UTC', committed_at) AS DATE) AS d, version FROM feature_commits
), cal AS (
    SELECT d, max(version) AS version FROM days WHERE isodow(d) = 1 GROUP BY d
), ranked AS (
    SELECT d, version, row_number() OVER (ORDER BY d DESC) AS rnk FROM cal
), pair AS (
    SELECT l.version AS lv, p.version AS pv, l.d AS lw, p.d AS pw
    FROM ranked l JOIN ranked p ON l.rnk = 1 AND p.rnk = 3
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
)
SELECT category, CAST(freq_latest AS BIGINT) AS freq_latest, CAST(freq_previous AS BIGINT) AS freq_previous,
       pct_latest, pct_previous, CAST(freq_latest - freq_previous AS BIGINT) AS freq_diff, pct_diff,
       CASE WHEN abs(pct_diff) > 5.0 THEN 'Significant Change' ELSE 'No Significant Change' END AS drift_flag,
       variable, CAST(lv AS BIGINT) AS latest_version, CAST(pv AS BIGINT) AS previous_version,
       lw AS latest_week, pw AS previous_week
FROM diffs, pair
) WHERE variable = 'hh_segment'
), g AS (
    SELECT DISTINCT variable, latest_version, 1 AS run FROM r1
    UNION ALL SELECT DISTINCT variable, latest_version, 2 FROM r2
    UNION ALL SELECT DISTINCT variable, latest_version, 4 FROM r4
)
SELECT category, freq_latest, freq_previous, pct_latest, pct_previous, freq_diff, pct_diff, drift_flag, variable, latest_version, previous_version, latest_week, previous_week FROM drift_history h
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.variable = h.variable AND g.latest_version = h.latest_version)
UNION ALL
SELECT category, freq_latest, freq_previous, pct_latest, pct_previous, freq_diff, pct_diff, drift_flag, variable, latest_version, previous_version, latest_week, previous_week FROM r1
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.run > 1 AND g.variable = r1.variable AND g.latest_version = r1.latest_version)
UNION ALL
SELECT category, freq_latest, freq_previous, pct_latest, pct_previous, freq_diff, pct_diff, drift_flag, variable, latest_version, previous_version, latest_week, previous_week FROM r2
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.run > 2 AND g.variable = r2.variable AND g.latest_version = r2.latest_version)
UNION ALL
SELECT category, freq_latest, freq_previous, pct_latest, pct_previous, freq_diff, pct_diff, drift_flag, variable, latest_version, previous_version, latest_week, previous_week FROM r4
