SELECT reporting_region, order_channel_name, count(*) AS order_count,
    count(*) FILTER (is_cancelled) AS cancelled_orders, count(*) - count(order_status) AS no_status_orders,
    avg(is_cancelled::INT) AS cancellation_rate,
    ifnull(sum(order_gross_revenue) FILTER (is_cancelled), 0)::DECIMAL(28, 2) AS cancelled_revenue
FROM {orders_cleaned} LEFT JOIN {order_rollup} USING (order_id) GROUP BY ALL
