-- Customers with one row in each of Monday ranks 3, 2, 1 whose text value goes x, y, x (x <> y).
WITH days AS (
    SELECT CAST(timezone('UTC', committed_at) AS DATE) AS d, version FROM feature_commits
), cal AS (
    SELECT d, max(version) AS version FROM days WHERE isodow(d) = 1 GROUP BY d
), ranked AS (
    SELECT d, version, row_number() OVER (ORDER BY d DESC) AS rnk FROM cal
), v AS (
    SELECT max(version) FILTER (WHERE rnk = 3) AS v1, max(version) FILTER (WHERE rnk = 2) AS v2,
           max(version) FILTER (WHERE rnk = 1) AS v3 FROM ranked
), sch AS (
    SELECT version, unnest(schema_columns) AS name FROM feature_commits
), mon AS (
    SELECT name FROM sch WHERE version = (SELECT v3 FROM v)
      AND (starts_with(name, 'hh_') OR starts_with(name, 'ind_'))
      AND NOT (ends_with(name, '_value') OR ends_with(name, '_scr'))
      AND name NOT IN ('customer_id', 'household_id')
      AND name IN (SELECT name FROM sch WHERE version = (SELECT v1 FROM v))
      AND name IN (SELECT name FROM sch WHERE version = (SELECT v2 FROM v))
), single AS (
    SELECT customer_id FROM feature_snapshots
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING count(*) FILTER (WHERE version = (SELECT v1 FROM v)) = 1
       AND count(*) FILTER (WHERE version = (SELECT v2 FROM v)) = 1
       AND count(*) FILTER (WHERE version = (SELECT v3 FROM v)) = 1
), long AS (
    SELECT * FROM (
        SELECT version, customer_id AS _key, COLUMNS(* EXCLUDE (version, customer_id))::VARCHAR FROM feature_snapshots
        WHERE customer_id IN (SELECT customer_id FROM single)
          AND version IN (SELECT v1 FROM v UNION ALL SELECT v2 FROM v UNION ALL SELECT v3 FROM v)
    ) UNPIVOT INCLUDE NULLS (val FOR variable IN (COLUMNS(* EXCLUDE (version, _key))))
), seq AS (
    SELECT a._key, a.variable, a.val AS x, b.val AS y, c.val AS z
    FROM long a JOIN long b ON a._key = b._key AND a.variable = b.variable
    JOIN long c ON a._key = c._key AND a.variable = c.variable
    WHERE a.version = (SELECT v1 FROM v) AND b.version = (SELECT v2 FROM v) AND c.version = (SELECT v3 FROM v)
      AND a.variable IN (SELECT name FROM mon)
)
SELECT variable, x AS first_value, y AS middle_value, CAST(count(*) AS BIGINT) AS customers
FROM seq WHERE x IS NOT NULL AND y IS NOT NULL AND x = z AND x <> y GROUP BY ALL
