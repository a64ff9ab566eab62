SELECT *, (ifnull(revenue_point_in_time, 0) - ifnull(revenue_current_state, 0))::DECIMAL(28, 2) AS difference
FROM (
    SELECT city_today AS city, sum(revenue)::DECIMAL(28, 2) AS revenue_current_state
    FROM {city_attribution_matrix} GROUP BY ALL
) FULL JOIN (
    SELECT customer_city AS city, sum(total_revenue)::DECIMAL(28, 2) AS revenue_point_in_time
    FROM {metrics_point_in_time} GROUP BY ALL
) USING (city)
