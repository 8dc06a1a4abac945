-- Customers joining, leaving and staying for each version against the next lower version with rows.
WITH ids AS (
    SELECT DISTINCT version, customer_id FROM feature_snapshots WHERE customer_id IS NOT NULL
), vs AS (
    SELECT version, lag(version) OVER (ORDER BY version) AS base FROM (SELECT DISTINCT version FROM feature_snapshots)
), cur AS (
    SELECT vs.version, vs.base, ids.customer_id FROM vs JOIN ids ON ids.version = vs.version WHERE vs.base IS NOT NULL
), old AS (
    SELECT vs.version, vs.base, ids.customer_id FROM vs JOIN ids ON ids.version = vs.base
)
SELECT coalesce(cur.version, old.version) AS version, coalesce(cur.base, old.base) AS base_version,
       CAST(count(*) FILTER (WHERE old.customer_id IS NULL) AS BIGINT) AS joined,
       CAST(count(*) FILTER (WHERE cur.customer_id IS NULL) AS BIGINT) AS "left",
       CAST(count(*) FILTER (WHERE cur.customer_id IS NOT NULL AND old.customer_id IS NOT NULL) AS BIGINT) AS kept
FROM cur FULL OUTER JOIN old ON cur.version = old.version AND cur.customer_id = old.customer_id
GROUP BY ALL
