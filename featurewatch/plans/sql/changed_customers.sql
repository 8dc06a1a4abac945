-- Customers with one row in each of versions 27 and 26 whose monitored text values differ.
WITH lcols AS (
    SELECT unnest(schema_columns) AS name, generate_subscripts(schema_columns, 1) AS pos
    FROM feature_commits WHERE version = 27
), pcols AS (
    SELECT unnest(schema_columns) AS name FROM feature_commits WHERE version = 26
), mon AS (
    SELECT name, pos FROM lcols
    WHERE (starts_with(name, 'hh_') OR starts_with(name, 'ind_'))
      AND NOT (ends_with(name, '_value') OR ends_with(name, '_scr'))
      AND name NOT IN ('customer_id', 'household_id') AND name IN (SELECT name FROM pcols)
), single AS (
    SELECT customer_id FROM feature_snapshots WHERE version IN (26, 27) AND customer_id IS NOT NULL
    GROUP BY customer_id HAVING count(*) FILTER (WHERE version = 26) = 1 AND count(*) FILTER (WHERE version = 27) = 1
), long AS (
    SELECT * FROM (
        SELECT version, customer_id AS _key, COLUMNS(* EXCLUDE (version, customer_id))::VARCHAR FROM feature_snapshots
        WHERE version IN (26, 27) AND customer_id IN (SELECT customer_id FROM single)
    ) UNPIVOT INCLUDE NULLS (val FOR variable IN (COLUMNS(* EXCLUDE (version, _key))))
), diff AS (
    SELECT l._key, l.variable, m.pos FROM long l JOIN long p ON l._key = p._key AND l.variable = p.variable
    JOIN mon m ON m.name = l.variable
    WHERE l.version = 27 AND p.version = 26 AND l.val IS DISTINCT FROM p.val
)
SELECT _key AS customer_id, list(variable ORDER BY pos) AS changed, CAST(count(*) AS INTEGER) AS n_changed
FROM diff GROUP BY _key
