-- Key checks of Monday ranks 1 and 2: rows, keyless rows, rows of repeated keys,
-- exact repeated rows and schema entries with no column in the table.
WITH days AS (
    SELECT CAST(timezone('UTC', committed_at) AS DATE) AS d, version FROM feature_commits
), cal AS (
    SELECT d, max(version) AS version FROM days WHERE isodow(d) = 1 GROUP BY d
), ranked AS (
    SELECT d, version, row_number() OVER (ORDER BY d DESC) AS rnk FROM cal
), pv AS (
    SELECT version FROM ranked WHERE rnk IN (1, 2)
), s AS (
    SELECT * FROM feature_snapshots WHERE version IN (SELECT version FROM pv)
), k AS (
    SELECT version, customer_id, count(*) AS n FROM s GROUP BY ALL
), d AS (
    SELECT version, count(*) AS n FROM (SELECT DISTINCT * FROM s) GROUP BY version
), cols AS (
    SELECT column_name FROM information_schema.columns WHERE table_name = 'feature_snapshots'
), absent AS (
    SELECT c.version, count(*) FILTER (WHERE x NOT IN (SELECT column_name FROM cols)) AS n
    FROM (SELECT version, unnest(schema_columns) AS x FROM feature_commits) c
    WHERE c.version IN (SELECT version FROM pv) GROUP BY c.version
), per AS (
    SELECT version, sum(n) AS rows_,
           coalesce(sum(n) FILTER (WHERE customer_id IS NULL), 0) AS null_key,
           coalesce(sum(n) FILTER (WHERE customer_id IS NOT NULL AND n >= 2), 0) AS dup
    FROM k GROUP BY version
)
SELECT per.version, 'rows' AS "check", CAST(rows_ AS BIGINT) AS value FROM per
UNION ALL SELECT version, 'null_key', CAST(null_key AS BIGINT) FROM per
UNION ALL SELECT version, 'duplicate_key_rows', CAST(dup AS BIGINT) FROM per
UNION ALL SELECT per.version, 'repeated_rows', CAST(rows_ - d.n AS BIGINT) FROM per JOIN d USING (version)
UNION ALL SELECT version, 'absent_columns', CAST(n AS BIGINT) FROM absent
