SELECT order_id, o.order_date, line_count, count(*) AS restated_lines, gross_revenue,
    ifnull(sum(line_gross_revenue), 0)::DECIMAL(28, 2) AS restated_revenue, lines_last_loaded_at AS last_restated_at
FROM {fct_orders} o JOIN {restated_lines} USING (order_id) GROUP BY ALL
