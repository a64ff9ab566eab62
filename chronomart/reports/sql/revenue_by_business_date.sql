SELECT order_date, count(*) AS order_count, sum(o.gross_revenue)::DECIMAL(28, 2) AS gross_revenue,
    sum(net_revenue)::DECIMAL(28, 2) AS net_revenue, max(ingestion_lag_days) AS worst_ingestion_lag_days,
    count(*) FILTER (ingestion_lag_days >= 2) AS orders_arriving_late,
    ifnull(sum(o.gross_revenue) FILTER (ingestion_lag_days >= 2), 0)::DECIMAL(28, 2) AS revenue_arriving_late
FROM {fct_orders} o GROUP BY ALL
