-- Monday rank 1 as (customer_id, variable, value text) for six listed columns, nulls kept.
WITH days AS (
    SELECT CAST(timezone('UTC', committed_at) AS DATE) AS d, version FROM feature_commits
), cal AS (
    SELECT d, max(version) AS version FROM days WHERE isodow(d) = 1 GROUP BY d
), ranked AS (
    SELECT d, version, row_number() OVER (ORDER BY d DESC) AS rnk FROM cal
), pair AS (
    SELECT l.version AS lv, p.version AS pv, l.d AS lw, p.d AS pw
    FROM ranked l JOIN ranked p ON l.rnk = 1 AND p.rnk = 2
)
SELECT * FROM (
    SELECT customer_id, CAST(hh_segment AS VARCHAR) AS hh_segment, CAST(hh_size AS VARCHAR) AS hh_size,
           CAST(ind_email_optin AS VARCHAR) AS ind_email_optin, CAST(ind_interests AS VARCHAR) AS ind_interests,
           CAST(ind_loyalty_tier AS VARCHAR) AS ind_loyalty_tier, CAST(ind_propensity_scr AS VARCHAR) AS ind_propensity_scr
    FROM feature_snapshots WHERE version = (SELECT lv FROM pair)
) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (customer_id))))
