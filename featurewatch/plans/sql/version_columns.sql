-- Each logged version's schema entries with their 1-based position.
SELECT version, unnest(schema_columns) AS column_name,
       CAST(generate_subscripts(schema_columns, 1) AS INTEGER) AS position
FROM feature_commits
