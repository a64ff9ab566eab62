SELECT franchisee, item_category, order_channel, sum(line_gross_revenue)::DECIMAL(28, 2) AS total_revenue,
    sum(line_gross_margin)::DECIMAL(28, 2) AS total_margin, count(DISTINCT order_id) AS order_count,
    total_revenue / order_count AS avg_order_value
FROM {described_lines} GROUP BY 1, 2, 3
