WITH second_run AS (
    SELECT * EXCLUDE (run_number) FROM {orders_after_each_run}
    WHERE run_number = 2 AND order_id IN (SELECT order_id FROM {fct_orders@2026-03-25 07:00})
)
SELECT order_id, order_date, order_status, line_count, gross_revenue, net_revenue, cogs, effective_loaded_at,
    merged_in_run
FROM (
    SELECT * FROM second_run WHERE order_id IN (SELECT order_id FROM {fct_orders})
    UNION ALL SELECT *, 3 FROM {fct_orders}
    WHERE effective_loaded_at + INTERVAL 3 DAY > (SELECT ifnull(max(effective_loaded_at), '-infinity') FROM second_run)
) QUALIFY merged_in_run = max(merged_in_run) OVER (PARTITION BY order_id)
