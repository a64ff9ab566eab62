SELECT franchisee, day_of_week_name, sum(line_gross_revenue)::DECIMAL(28, 2) AS total_revenue,
    sum(line_gross_margin)::DECIMAL(28, 2) AS total_margin, count(DISTINCT order_id) AS order_count
FROM {described_lines} GROUP BY 1, 2
