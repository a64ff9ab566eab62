SELECT ingestion_lag_days, count(*) AS order_count, sum(gross_revenue)::DECIMAL(28, 2) AS revenue,
    min(order_date) AS earliest_business_date, max(order_date) AS latest_business_date
FROM {fct_orders} GROUP BY ALL
