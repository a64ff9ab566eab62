SELECT customer_city, loyalty_tier, sum(line_gross_revenue)::DECIMAL(28, 2) AS total_revenue,
    count(DISTINCT order_id) AS order_count
FROM {described_lines} GROUP BY 1, 2
