SELECT rule_name, order_id, order_date, line_count, gross_revenue, net_revenue, ingestion_lag_days FROM (
    SELECT 'net_not_above_gross' AS rule_name, * FROM {fct_orders} WHERE net_revenue > gross_revenue
    UNION ALL SELECT 'has_lines', * FROM {fct_orders} WHERE line_count = 0 AND year(order_date) >= 2026
    UNION ALL SELECT 'loaded_after_sale', * FROM {fct_orders} WHERE ifnull(ingestion_lag_days, -1) < 0
)
