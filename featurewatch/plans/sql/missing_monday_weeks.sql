-- Monday-to-Sunday weeks (UTC dates) whose Monday has no commit.
WITH c AS (
    SELECT committed_at, CAST(timezone('UTC', committed_at) AS DATE) AS d FROM feature_commits
), w AS (
    SELECT committed_at, d, CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) AS week_start FROM c
), weeks AS (
    SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start FROM w
)
SELECT weeks.week_start, CAST(count(w.d) AS BIGINT) AS commits, min(w.committed_at) AS first_commit
FROM weeks LEFT JOIN w ON w.week_start = weeks.week_start
GROUP BY weeks.week_start
HAVING count(*) FILTER (WHERE w.d = weeks.week_start) = 0
