WITH days AS (
    SELECT *, date_trunc('week', business_date)::DATE AS week_start FROM {agg_daily_truck_performance}
    WHERE truck_id IS NOT NULL AND business_date IS NOT NULL
), weeks AS (
    SELECT week_start, truck_id, truck_name, count(*) AS trading_days, sum(order_count)::BIGINT AS order_count,
        ifnull(sum(gross_revenue), 0)::DECIMAL(28, 2) AS gross_revenue,
        ifnull(sum(net_revenue), 0)::DECIMAL(28, 2) AS net_revenue,
        ifnull(sum(gross_margin), 0)::DECIMAL(28, 2) AS gross_margin
    FROM days GROUP BY ALL
), buyers AS (
    SELECT week_start, truck_id, count(DISTINCT customer_id) AS distinct_customers,
        ifnull(sum(line_gross_revenue) FILTER (customer_tier_at_order IN ('GOLD', 'PLATINUM')), 0)::DECIMAL(28, 2)
            AS top_tier_revenue
    FROM days JOIN {fct_order_lines} USING (truck_id, date_key) GROUP BY ALL
)
SELECT w.*, distinct_customers, top_tier_revenue, p.gross_revenue AS previous_week_revenue
FROM weeks w JOIN buyers USING (week_start, truck_id)
LEFT JOIN weeks p ON p.truck_id = w.truck_id AND p.week_start = w.week_start - 7
