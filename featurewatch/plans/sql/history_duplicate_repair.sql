-- One copy of each row of the newest run of every (variable, latest_version) group.
WITH newest AS (
    SELECT variable, latest_version, max(run_timestamp) AS t FROM drift_history GROUP BY ALL
), repaired AS (
    SELECT DISTINCT h.* FROM drift_history h
    JOIN newest n ON h.variable = n.variable AND h.latest_version = n.latest_version AND h.run_timestamp = n.t
)
SELECT * FROM repaired
