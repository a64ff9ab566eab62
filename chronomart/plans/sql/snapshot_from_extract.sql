WITH single AS (
    SELECT * FROM {customer_extract} QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
), taken AS (
    SELECT * FROM single x
    WHERE _loaded_at IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM {snapshot_customers} h
        WHERE h.customer_id = x.customer_id AND (
            h.valid_from >= x._loaded_at
            OR h.valid_to <> '9999-12-31' AND h.valid_to > x._loaded_at
            OR h.valid_to = '9999-12-31'
                AND (h.city, h.postal_code, h.loyalty_tier, h.email, h.marketing_opt_in)
                IS NOT DISTINCT FROM (x.city, x.postal_code, x.loyalty_tier, x.email, x.marketing_opt_in)
        )
    )
), decided AS (
    SELECT h.* EXCLUDE (version_id), t._loaded_at, CASE
        WHEN valid_to <> '9999-12-31' THEN 'kept'
        WHEN t.customer_id IS NOT NULL THEN 'superseded'
        WHEN h.customer_id NOT IN (SELECT customer_id FROM {customer_extract}) THEN 'invalidated'
        ELSE 'kept' END AS run_action
    FROM {snapshot_customers} h LEFT JOIN taken t ON t.customer_id = h.customer_id
)
SELECT * EXCLUDE (_loaded_at) REPLACE (CASE run_action
    WHEN 'superseded' THEN _loaded_at WHEN 'invalidated' THEN TIMESTAMP '2026-04-02 07:00' ELSE valid_to END AS valid_to)
FROM decided
UNION ALL
SELECT *, TIMESTAMP '9999-12-31', 'opened' FROM taken
