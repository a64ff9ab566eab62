SELECT order_date, customer_city_at_order, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
    ifnull(sum(line_gross_revenue), 0)::DECIMAL(28, 2) AS revenue
FROM {fct_order_lines} GROUP BY ALL
