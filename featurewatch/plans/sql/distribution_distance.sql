-- Total variation, Jensen-Shannon divergence (natural log) and chi-square statistic of the
-- 2 x k count table, per monitored column of ranks 1 and 2.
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
), sh AS (
    SELECT variable, freq_latest, freq_previous, tl, tp, freq_latest / tl AS a, freq_previous / tp AS b FROM j, tot
), terms AS (
    SELECT variable, abs(a - b) AS tv,
           (CASE WHEN a > 0 THEN a * ln(a / ((a + b) / 2)) ELSE 0 END
            + CASE WHEN b > 0 THEN b * ln(b / ((a + b) / 2)) ELSE 0 END) AS js,
           power(freq_latest - tl * (freq_latest + freq_previous) / (tl + tp), 2) / (tl * (freq_latest + freq_previous) / (tl + tp))
           + power(freq_previous - tp * (freq_latest + freq_previous) / (tl + tp), 2) / (tp * (freq_latest + freq_previous) / (tl + tp)) AS chi
    FROM sh
)
SELECT variable, CAST(count(*) AS BIGINT) AS categories, sum(tv) / 2 AS total_variation, sum(js) / 2 AS jensen_shannon,
       sum(chi) AS chi_square, CAST(count(*) - 1 AS BIGINT) AS degrees_of_freedom
FROM terms GROUP BY variable
