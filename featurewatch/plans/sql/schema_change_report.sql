-- Columns added or dropped against the version just below, from the commit log.
WITH w AS (
    SELECT version, operation, committed_at, schema_columns,
           lag(schema_columns) OVER (ORDER BY version) AS prev FROM feature_commits
)
SELECT version, unnest(list_filter(schema_columns, lambda x: NOT list_contains(prev, x))) AS column_name,
       'added' AS change, operation, committed_at FROM w WHERE prev IS NOT NULL
UNION ALL
SELECT version, unnest(list_filter(prev, lambda x: NOT list_contains(schema_columns, x))), 'dropped', operation, committed_at
FROM w WHERE prev IS NOT NULL
