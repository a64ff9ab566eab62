SELECT order_id, truck_id, customer_id, order_date, order_loaded_at::DATE AS arrival_date, ingestion_lag_days,
    gross_revenue
FROM {fct_orders} WHERE arrival_date > order_date + 1
