WITH days AS (
    SELECT run_number, order_date, count(*) AS orders, sum(gross_revenue)::DECIMAL(28, 2) AS revenue
    FROM {orders_after_each_run} WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT b.run_number + 1 AS run_number, b.order_date, b.orders AS orders_before, ifnull(a.orders, 0) AS orders_after,
    b.revenue AS revenue_before, ifnull(a.revenue, 0) AS revenue_after,
    (revenue_after - revenue_before)::DECIMAL(28, 2) AS revenue_change
FROM days b LEFT JOIN days a ON a.order_date = b.order_date AND a.run_number = b.run_number + 1
WHERE b.run_number < 3 AND (orders_before <> orders_after OR revenue_before <> revenue_after)
