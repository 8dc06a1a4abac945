-- Streaks of at least 3 consecutive weeks (of the variable's own weeks) flagging a category.
WITH newest AS (
    SELECT variable, latest_version, max(run_timestamp) AS t FROM drift_history GROUP BY ALL
), repaired AS (
    SELECT DISTINCT h.* FROM drift_history h
    JOIN newest n ON h.variable = n.variable AND h.latest_version = n.latest_version AND h.run_timestamp = n.t
), weeks AS (
    SELECT variable, latest_week, row_number() OVER (PARTITION BY variable ORDER BY latest_week) AS wk
    FROM (SELECT DISTINCT variable, latest_week FROM repaired)
), flagged AS (
    SELECT DISTINCT r.variable, r.category, r.latest_week, w.wk FROM repaired r
    JOIN weeks w ON w.variable = r.variable AND w.latest_week = r.latest_week
    WHERE r.drift_flag = 'Significant Change'
), runs AS (
    SELECT *, wk - row_number() OVER (PARTITION BY variable, category ORDER BY wk) AS grp FROM flagged
)
SELECT variable, category, min(latest_week) AS first_week, max(latest_week) AS last_week,
       CAST(count(*) AS INTEGER) AS weeks
FROM runs GROUP BY variable, category, grp HAVING count(*) >= 3
