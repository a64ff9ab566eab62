SELECT order_id, count(*) AS line_count, sum(quantity)::BIGINT AS total_units,
    sum(line_gross_revenue)::DECIMAL(28, 2) AS order_gross_revenue, sum(line_cogs)::DECIMAL(28, 2) AS order_cogs,
    sum(line_gross_margin)::DECIMAL(28, 2) AS order_gross_margin, max(loaded_at) AS lines_last_loaded_at
FROM {order_lines_enriched} GROUP BY ALL
