SELECT md5(order_id::TEXT) AS order_key, order_id,
    md5(ifnull(customer_id::TEXT, '_DBT_NULL_')) AS customer_key,
    md5(ifnull(truck_id::TEXT, '_DBT_NULL_')) AS truck_key,
    md5(ifnull(location_id::TEXT, '_DBT_NULL_')) AS location_key,
    strftime(order_date, '%Y%m%d')::INT AS date_key, customer_id, truck_id, location_id, order_ts, order_date,
    order_channel_code, order_channel_name, order_channel_group, is_digital_channel, order_status, order_currency,
    ifnull(line_count, 0) AS line_count, ifnull(total_units, 0) AS total_units,
    ifnull(order_gross_revenue, 0) AS gross_revenue, ifnull(order_cogs, 0) AS cogs,
    ifnull(order_gross_margin, 0) AS gross_margin, discount_amount,
    (gross_revenue - discount_amount)::DECIMAL(28, 2) AS net_revenue, loaded_at AS order_loaded_at,
    lines_last_loaded_at, greatest(loaded_at, lines_last_loaded_at) AS effective_loaded_at,
    (loaded_at::DATE - order_date)::INT AS ingestion_lag_days
FROM {orders_cleaned} LEFT JOIN {order_rollup} USING (order_id)
WHERE order_status <> 'CANCELLED'
