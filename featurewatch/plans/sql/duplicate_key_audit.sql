-- Non-null customers with two or more rows in a version, and how many distinct rows they have.
WITH r AS (
    SELECT version, customer_id, count(*) AS rows FROM feature_snapshots
    WHERE customer_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
), d AS (
    SELECT version, customer_id, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM feature_snapshots WHERE customer_id IS NOT NULL) GROUP BY ALL
)
SELECT r.version, r.customer_id, CAST(r.rows AS BIGINT) AS rows, CAST(d.distinct_rows AS BIGINT) AS distinct_rows
FROM r JOIN d USING (version, customer_id)
