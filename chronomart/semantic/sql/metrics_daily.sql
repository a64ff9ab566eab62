SELECT order_date, sum(line_gross_revenue)::DECIMAL(28, 2) AS total_revenue,
    count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS total_units
FROM {described_lines} GROUP BY 1
