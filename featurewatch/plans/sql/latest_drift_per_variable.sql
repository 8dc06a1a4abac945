-- Each variable's repaired group with the highest latest_version.
WITH newest AS (
    SELECT variable, latest_version, max(run_timestamp) AS t FROM drift_history GROUP BY ALL
), repaired AS (
    SELECT DISTINCT h.* FROM drift_history h
    JOIN newest n ON h.variable = n.variable AND h.latest_version = n.latest_version AND h.run_timestamp = n.t
), top AS (SELECT variable, max(latest_version) AS v FROM repaired GROUP BY variable)
SELECT r.* FROM repaired r JOIN top ON r.variable = top.variable AND r.latest_version = top.v
