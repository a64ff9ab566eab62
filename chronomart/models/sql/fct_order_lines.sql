SELECT md5(order_line_id::TEXT) AS order_line_key, order_key, order_line_id, o.order_id, line_number,
    customer_key, truck_key, location_key, md5(ifnull(menu_item_id::TEXT, '_DBT_NULL_')) AS menu_item_key, date_key,
    md5(
        ifnull(o.customer_id::TEXT, '_DBT_NULL_') || '||' || ifnull(customer_valid_from_at_order::TEXT, '_DBT_NULL_')
    ) AS customer_history_key,
    s.version_id AS customer_version_id_at_order, o.customer_id, truck_id, location_id, menu_item_id,
    o.order_ts, order_date, order_channel_code, order_channel_name, order_channel_group, is_digital_channel,
    item_name, item_category, is_healthy, customer_city_at_order, customer_postal_code_at_order,
    customer_tier_at_order, customer_country_at_order, customer_version_at_order, customer_has_changed_since,
    quantity, unit_price_usd, e.line_gross_revenue, line_cogs, line_gross_margin,
    line_loaded_at, a.order_loaded_at, a.effective_loaded_at
FROM {order_lines_attributed} a
JOIN {order_lines_enriched} e USING (order_line_id)
JOIN {fct_orders} o ON o.order_id = a.order_id
LEFT JOIN {snapshot_customers} s ON s.customer_id = a.customer_id AND s.valid_from = customer_valid_from_at_order
