WITH RECURSIVE links AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY email) AS b FROM {stg_customers} WHERE email <> ''
    UNION SELECT customer_id, min(customer_id) OVER (PARTITION BY phone) FROM {stg_customers} WHERE phone <> ''
), reached(origin, customer_id) AS (
    SELECT customer_id, customer_id FROM {stg_customers} WHERE customer_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT origin, b FROM reached JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = customer_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
