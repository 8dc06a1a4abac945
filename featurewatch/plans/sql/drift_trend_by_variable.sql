-- Per variable and week of the repaired history: categories, flagged categories, largest |change|.
WITH newest AS (
    SELECT variable, latest_version, max(run_timestamp) AS t FROM drift_history GROUP BY ALL
), repaired AS (
    SELECT DISTINCT h.* FROM drift_history h
    JOIN newest n ON h.variable = n.variable AND h.latest_version = n.latest_version AND h.run_timestamp = n.t
)
SELECT variable, latest_week, max(latest_version) AS latest_version,
       CAST(count(DISTINCT category) AS BIGINT) AS categories,
       CAST(count(DISTINCT category) FILTER (WHERE drift_flag = 'Significant Change') AS BIGINT) AS flagged,
       max(abs(pct_diff)) AS max_abs_pct_diff
FROM repaired GROUP BY variable, latest_week
