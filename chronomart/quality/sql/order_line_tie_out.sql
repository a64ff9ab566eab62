SELECT order_id, order_date, gross_revenue AS order_level_revenue, sum_of_line_revenue,
    (gross_revenue - sum_of_line_revenue)::DECIMAL(28, 2) AS difference,
    order_loaded_at, lines_last_loaded_at, effective_loaded_at
FROM {merge_fct_orders}
JOIN (
    SELECT order_id, sum(line_gross_revenue)::DECIMAL(28, 2) AS sum_of_line_revenue
    FROM {merge_fct_order_lines} GROUP BY ALL
) USING (order_id)
