SELECT customer_name, sum(line_gross_revenue)::DECIMAL(28, 2) AS total_revenue,
    count(DISTINCT order_id) AS order_count, total_revenue / order_count AS avg_order_value
FROM {described_lines} WHERE loyalty_tier = 'GOLD' GROUP BY 1
