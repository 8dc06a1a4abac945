-- Rows before and after removing exact repeated rows, per version.
WITH b AS (SELECT version, count(*) AS n FROM feature_snapshots GROUP BY version),
a AS (SELECT version, count(*) AS n FROM (SELECT DISTINCT * FROM feature_snapshots) GROUP BY version)
SELECT b.version, CAST(b.n AS BIGINT) AS rows_before, CAST(a.n AS BIGINT) AS rows_after,
       CAST(b.n - a.n AS BIGINT) AS removed
FROM b JOIN a USING (version)
