SELECT order_id, truck_id, customer_id, location_id, order_ts, order_ts::DATE AS order_date,
    upper(trim(order_channel, ' ')) AS order_channel_code, upper(trim(order_status, ' ')) AS order_status,
    upper(trim(order_currency, ' ')) AS order_currency,
    ifnull(discount_amount, 0)::DECIMAL(10, 2) AS discount_amount, _loaded_at AS loaded_at
FROM {current_order_headers}
