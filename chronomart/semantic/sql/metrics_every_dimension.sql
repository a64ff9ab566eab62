SELECT dimension_name, dimension_value,
    sum(line_gross_revenue)::DECIMAL(28, 2) AS total_revenue, sum(line_cogs)::DECIMAL(28, 2) AS total_cogs,
    sum(line_gross_margin)::DECIMAL(28, 2) AS total_margin,
    total_margin / nullif(total_revenue, 0) AS gross_margin_pct, sum(quantity)::BIGINT AS total_units,
    count(DISTINCT order_id) AS order_count, total_revenue / order_count AS avg_order_value
FROM (
    SELECT * REPLACE (is_healthy::TEXT AS is_healthy, order_date::TEXT AS order_date, is_weekend::TEXT AS is_weekend)
    FROM {described_lines}
) UNPIVOT INCLUDE NULLS (dimension_value FOR dimension_name IN (
    customer_name, customer_city, loyalty_tier, region, truck_name, franchisee, truck_status, item_name,
    item_category, is_healthy, location_name, trading_city, order_date, month_name, day_of_week_name, is_weekend,
    order_channel
))
GROUP BY 1, 2
