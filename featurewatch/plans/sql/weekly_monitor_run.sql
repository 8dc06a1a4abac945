-- Rows per table and variable after the weekly run: the summary, the history with the run's
-- groups replaced, and the transition matrix.
SELECT 'summary' AS table_name, variable, CAST(count(*) AS BIGINT) AS rows FROM (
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
) GROUP BY variable
UNION ALL
SELECT 'history', variable, count(*) FROM (
-- Stored history after the weekly drift job: groups of Monday ranks 1 and 2 replaced by their drift; run times left out.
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
)
SELECT category, freq_latest, freq_previous, pct_latest, pct_previous, freq_diff, pct_diff, drift_flag,
       variable, latest_version, previous_version, latest_week, previous_week
FROM drift_history h
WHERE NOT EXISTS (SELECT 1 FROM report r WHERE r.variable = h.variable AND r.latest_version = h.latest_version)
UNION ALL
SELECT * FROM report
) GROUP BY variable
UNION ALL
SELECT 'transitions', variable, count(*) FROM (
-- Full transition report of ranks 1 and 2: counts as in transition counts, shares over
-- each previous value and each latest value (nulls one group), and the transition type.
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
    SELECT * FROM (
        SELECT version, customer_id AS _key, COLUMNS(* EXCLUDE (version, customer_id))::VARCHAR
        FROM feature_snapshots WHERE version IN (SELECT lv FROM pair UNION ALL SELECT pv FROM pair)
    ) UNPIVOT INCLUDE NULLS (val FOR variable IN (COLUMNS(* EXCLUDE (version, _key))))
), card AS (
    SELECT variable,
           greatest(count(DISTINCT val) FILTER (WHERE version = (SELECT lv FROM pair)),
                    count(DISTINCT val) FILTER (WHERE version = (SELECT pv FROM pair))) AS top
    FROM long WHERE variable IN (SELECT name FROM cand) GROUP BY variable
), l AS (
    SELECT _key, variable, val FROM long
    WHERE version = (SELECT lv FROM pair) AND variable IN (SELECT variable FROM card WHERE top >= 2 AND top < 20)
), p AS (
    SELECT _key, variable, val FROM long
    WHERE version = (SELECT pv FROM pair) AND variable IN (SELECT variable FROM card WHERE top >= 2 AND top < 20)
), c AS (
    SELECT coalesce(l.variable, p.variable) AS variable, p.val AS previous_value, l.val AS latest_value, count(*) AS n
    FROM l FULL OUTER JOIN p ON l._key = p._key AND l.variable = p.variable GROUP BY ALL
), w AS (
    SELECT *, sum(n) OVER (PARTITION BY variable, previous_value) AS out_total,
              sum(n) OVER (PARTITION BY variable, latest_value) AS in_total
    FROM c
)
SELECT variable, previous_value, latest_value, CAST(n AS BIGINT) AS count,
       CAST((SELECT lv FROM pair) AS BIGINT) AS latest_version, CAST((SELECT pv FROM pair) AS BIGINT) AS previous_version,
       (SELECT lw FROM pair) AS latest_week, (SELECT pw FROM pair) AS previous_week,
       CAST(round(CAST(CAST(100 * n / out_total AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS pct_of_previous,
       CASE WHEN previous_value IS NULL AND latest_value IS NOT NULL THEN 'new_in_latest'
            WHEN previous_value IS NOT NULL AND latest_value IS NULL THEN 'missing_in_latest'
            WHEN previous_value IS NULL AND latest_value IS NULL THEN 'both_null'
            WHEN previous_value = latest_value THEN 'stayed' ELSE 'moved' END AS transition_type,
       CAST(round(CAST(CAST(100 * n / in_total AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS pct_of_latest
FROM w
) GROUP BY variable
