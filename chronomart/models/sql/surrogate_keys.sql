SELECT order_id, md5(order_id::TEXT) AS order_key, md5(ifnull(customer_id::TEXT, '_DBT_NULL_')) AS customer_key,
    md5(array_to_string(
        [ifnull(part, '_DBT_NULL_') FOR part IN [customer_id::TEXT, order_ts::TEXT, order_channel_code]], '||'
    )) AS visit_key
FROM {stg_order_headers}
