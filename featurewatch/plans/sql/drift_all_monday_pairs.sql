-- Drift of every consecutive pair of Monday versions that both have rows, threshold 5.0.
WITH days AS (
    SELECT CAST(timezone('UTC', committed_at) AS DATE) AS d, version FROM feature_commits
), cal AS (
    SELECT d, max(version) AS version FROM days WHERE isodow(d) = 1 GROUP BY d
), ordered AS (
    SELECT d, version, lag(version) OVER (ORDER BY d) AS pv, lag(d) OVER (ORDER BY d) AS pd FROM cal
), retained AS (
    SELECT DISTINCT version FROM feature_snapshots
), pairs AS (
    SELECT version AS lv, pv, d AS lw, pd AS pw FROM ordered
    WHERE pv IN (SELECT version FROM retained) AND version IN (SELECT version FROM retained)
), sch AS (
    SELECT version, unnest(schema_columns) AS name FROM feature_commits
), mon AS (
    SELECT p.lv, s.name FROM pairs p JOIN sch s ON s.version = p.lv
    WHERE (starts_with(s.name, 'hh_') OR starts_with(s.name, 'ind_'))
      AND NOT (ends_with(s.name, '_value') OR ends_with(s.name, '_scr'))
      AND s.name NOT IN ('customer_id', 'household_id')
      AND EXISTS (SELECT 1 FROM sch s2 WHERE s2.version = p.pv AND s2.name = s.name)
), long AS (
    SELECT * FROM (
        SELECT version, COLUMNS(* EXCLUDE (version))::VARCHAR FROM feature_snapshots
        WHERE version IN (SELECT lv FROM pairs UNION SELECT pv FROM pairs)
    ) UNPIVOT INCLUDE NULLS (val FOR variable IN (COLUMNS(* EXCLUDE (version))))
), hist AS (
    SELECT version, variable, coalesce(val, '(null)') AS category, count(*) AS n FROM long GROUP BY ALL
), tot AS (
    SELECT version, count(*) AS t FROM feature_snapshots GROUP BY version
), hl AS (
    SELECT p.lv, h.variable, h.category, h.n FROM pairs p JOIN hist h ON h.version = p.lv
    JOIN mon m ON m.lv = p.lv AND m.name = h.variable
), hp AS (
    SELECT p.lv, h.variable, h.category, h.n FROM pairs p JOIN hist h ON h.version = p.pv
    JOIN mon m ON m.lv = p.lv AND m.name = h.variable
), j AS (
    SELECT coalesce(hl.lv, hp.lv) AS lv, coalesce(hl.variable, hp.variable) AS variable,
           coalesce(hl.category, hp.category) AS category,
           coalesce(hl.n, 0) AS freq_latest, coalesce(hp.n, 0) AS freq_previous
    FROM hl FULL OUTER JOIN hp ON hl.lv = hp.lv AND hl.variable = hp.variable AND hl.category = hp.category
), shares AS (
    SELECT j.*, p.pv, p.lw, p.pw,
           CAST(round(CAST(CAST(100 * freq_latest / tl.t AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS pct_latest,
           CAST(round(CAST(CAST(100 * freq_previous / tp.t AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS pct_previous
    FROM j JOIN pairs p ON p.lv = j.lv JOIN tot tl ON tl.version = p.lv JOIN tot tp ON tp.version = p.pv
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
    FROM diffs
)
SELECT * FROM report
