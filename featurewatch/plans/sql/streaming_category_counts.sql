-- Per logged version with rows: histogram of the version's own monitored columns, nulls as (null).
WITH sch AS (
    SELECT version, unnest(schema_columns) AS name FROM feature_commits
), mon AS (
    SELECT version, name FROM sch
    WHERE (starts_with(name, 'hh_') OR starts_with(name, 'ind_'))
      AND NOT (ends_with(name, '_value') OR ends_with(name, '_scr'))
      AND name NOT IN ('customer_id', 'household_id')
), long AS (
    SELECT * FROM (
        SELECT version, COLUMNS(* EXCLUDE (version))::VARCHAR FROM feature_snapshots
    ) UNPIVOT INCLUDE NULLS (val FOR variable IN (COLUMNS(* EXCLUDE (version))))
)
SELECT l.version, l.variable, coalesce(l.val, '(null)') AS category, CAST(count(*) AS BIGINT) AS freq
FROM long l JOIN mon m ON m.version = l.version AND m.name = l.variable
GROUP BY ALL
