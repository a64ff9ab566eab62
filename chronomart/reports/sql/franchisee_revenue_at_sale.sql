SELECT o.truck_id, h.franchisee_name AS franchisee_at_sale, t.franchisee_name AS franchisee_now,
    count(*) AS order_count, sum(gross_revenue)::DECIMAL(28, 2) AS gross_revenue,
    sum(net_revenue)::DECIMAL(28, 2) AS net_revenue, min(order_ts) AS first_sale_ts, max(order_ts) AS last_sale_ts
FROM {fct_orders} o
LEFT JOIN {dim_truck_history} h ON h.truck_id = o.truck_id AND valid_from <= order_ts AND order_ts < valid_to
LEFT JOIN {dim_truck} t ON t.truck_id = o.truck_id
GROUP BY ALL
