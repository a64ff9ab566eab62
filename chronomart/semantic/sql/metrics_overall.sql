SELECT sum(line_gross_revenue)::DECIMAL(28, 2) AS total_revenue, sum(line_cogs)::DECIMAL(28, 2) AS total_cogs,
    sum(line_gross_margin)::DECIMAL(28, 2) AS total_margin,
    total_margin / nullif(total_revenue, 0) AS gross_margin_pct, sum(quantity)::BIGINT AS total_units,
    count(DISTINCT order_id) AS order_count, total_revenue / order_count AS avg_order_value
FROM {fct_order_lines}
