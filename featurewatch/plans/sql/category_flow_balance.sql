-- Per categorical column and non-null value of ranks 1 and 2: stayers, inflow, outflow, net.
WITH days AS (
    SELECT CAST(timezone('UTC', committed_at) AS DATE) AS d, version FROM feature_commits
), cal AS (
    SELECT d, max(version) AS version FROM days WHERE isodow(d) = 1 GROUP BY d
), ranked AS (
    SELECT d, version, row_number() OVER (ORDER BY d DESC) AS rnk FROM cal
), pair AS (
    SELECT l.version AS lv, p.version AS pv, l.d AS lw, p.d AS pw
    FROM ranked l JOIN ranked p ON l.rnk = 1 AND p.rnk = 2
), lcols AS (
    SELECT unnest(schema_columns) AS name FROM feature_commits WHERE version = (SELECT lv FROM pair)
), pcols AS (
    SELECT unnest(schema_columns) AS name FROM feature_commits WHERE version = (SELECT pv FROM pair)
), cand AS (
    SELECT name FROM lcols WHERE name IN (SELECT name FROM pcols) AND name <> 'customer_id'
), long AS (
    SELECT * FROM (
        SELECT version, customer_id AS _key, COLUMNS(* EXCLUDE (version, customer_id))::VARCHAR
        FROM feature_snapshots WHERE version IN (SELECT lv FROM pair UNION ALL SELECT pv FROM pair)
    ) UNPIVOT INCLUDE NULLS (val FOR variable IN (COLUMNS(* EXCLUDE (version, _key))))
), card AS (
    SELECT variable,
           greatest(count(DISTINCT val) FILTER (WHERE version = (SELECT lv FROM pair)),
                    count(DISTINCT val) FILTER (WHERE version = (SELECT pv FROM pair))) AS top
    FROM long WHERE variable IN (SELECT name FROM cand) GROUP BY variable
), cat AS (
    SELECT variable FROM card WHERE top >= 2 AND top < 20
), l AS (
    SELECT _key, variable, val FROM long WHERE version = (SELECT lv FROM pair) AND variable IN (SELECT variable FROM cat)
), p AS (
    SELECT _key, variable, val FROM long WHERE version = (SELECT pv FROM pair) AND variable IN (SELECT variable FROM cat)
), c AS (
    SELECT coalesce(l.variable, p.variable) AS variable, p.val AS previous_value, l.val AS latest_value, count(*) AS n
    FROM l FULL OUTER JOIN p ON l._key = p._key AND l.variable = p.variable GROUP BY ALL
), vals AS (
    SELECT variable, latest_value AS value FROM c WHERE latest_value IS NOT NULL
    UNION SELECT variable, previous_value FROM c WHERE previous_value IS NOT NULL
), f AS (
    SELECT v.variable, v.value,
           coalesce((SELECT sum(n) FROM c WHERE c.variable = v.variable AND c.previous_value = v.value AND c.latest_value = v.value), 0) AS stayed,
           coalesce((SELECT sum(n) FROM c WHERE c.variable = v.variable AND c.latest_value = v.value
                     AND (c.previous_value IS NULL OR c.previous_value <> v.value)), 0) AS inflow,
           coalesce((SELECT sum(n) FROM c WHERE c.variable = v.variable AND c.previous_value = v.value
                     AND (c.latest_value IS NULL OR c.latest_value <> v.value)), 0) AS outflow
    FROM vals v
)
SELECT variable, value, CAST(stayed AS BIGINT) AS stayed, CAST(inflow AS BIGINT) AS inflow,
       CAST(outflow AS BIGINT) AS outflow, CAST(inflow - outflow AS BIGINT) AS net FROM f
