-- Runs of Monday versions in which a customer holds a value, found by numbering each value's versions.
WITH days AS (
    SELECT CAST(timezone('UTC', committed_at) AS DATE) AS d, version FROM feature_commits
), cal AS (
    SELECT d, max(version) AS version FROM days WHERE isodow(d) = 1 GROUP BY d
), kept AS (
    SELECT version, d, row_number() OVER (ORDER BY d) AS i FROM cal
    WHERE version IN (SELECT version FROM feature_snapshots)
), sch AS (
    SELECT version, unnest(schema_columns) AS name FROM feature_commits
), long AS (
    SELECT * FROM (
        SELECT version, customer_id AS _key, COLUMNS(* EXCLUDE (version, customer_id))::VARCHAR
        FROM feature_snapshots WHERE customer_id IS NOT NULL AND version IN (SELECT version FROM kept)
    ) UNPIVOT INCLUDE NULLS (val FOR variable IN (COLUMNS(* EXCLUDE (version, _key))))
), held AS (
    SELECT DISTINCT l._key, l.variable, l.val, k.i, k.version, k.d
    FROM long l JOIN kept k ON k.version = l.version JOIN sch s ON s.version = l.version AND s.name = l.variable
    WHERE (starts_with(l.variable, 'hh_') OR starts_with(l.variable, 'ind_'))
      AND NOT (ends_with(l.variable, '_value') OR ends_with(l.variable, '_scr'))
), numbered AS (
    SELECT *, i - row_number() OVER (PARTITION BY _key, variable, val ORDER BY i) AS run FROM held
)
SELECT _key AS customer_id, variable, val AS value,
       CAST(arg_min(version, i) AS BIGINT) AS first_version, CAST(arg_max(version, i) AS BIGINT) AS last_version,
       min(d) AS first_week, max(d) AS last_week
FROM numbered GROUP BY _key, variable, val, run
