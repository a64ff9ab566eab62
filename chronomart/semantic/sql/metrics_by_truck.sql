SELECT truck_name, sum(line_gross_revenue)::DECIMAL(28, 2) AS total_revenue,
    sum(quantity)::BIGINT AS total_units, count(DISTINCT order_id) AS order_count
FROM {described_lines} GROUP BY 1
