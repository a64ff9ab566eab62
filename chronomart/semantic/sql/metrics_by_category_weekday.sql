SELECT item_category, day_of_week_name, sum(line_gross_revenue)::DECIMAL(28, 2) AS total_revenue,
    sum(line_gross_margin)::DECIMAL(28, 2) AS total_margin, total_margin / nullif(total_revenue, 0) AS gross_margin_pct
FROM {described_lines} GROUP BY 1, 2
