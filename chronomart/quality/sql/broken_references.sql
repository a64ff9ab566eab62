SELECT *, count(*) AS occurrences FROM (
    SELECT 'stg_trucks', 'primary_location_id', primary_location_id::TEXT
        FROM {stg_trucks} ANTI JOIN {stg_locations} ON primary_location_id = location_id
    UNION ALL SELECT 'stg_locations', 'country', country
        FROM {stg_locations} ANTI JOIN {country_region} USING (country)
    UNION ALL SELECT 'stg_order_headers', 'order_channel_code', order_channel_code
        FROM {stg_order_headers} ANTI JOIN {order_channel_map} ON order_channel_code = channel_code
    UNION ALL SELECT 'stg_order_headers', 'truck_id', truck_id::TEXT
        FROM {stg_order_headers} ANTI JOIN {stg_trucks} USING (truck_id)
    UNION ALL SELECT 'stg_order_lines', 'order_id', order_id::TEXT
        FROM {stg_order_lines} ANTI JOIN {stg_order_headers} USING (order_id)
    UNION ALL SELECT 'stg_order_lines', 'menu_item_id', menu_item_id::TEXT
        FROM {stg_order_lines} ANTI JOIN {stg_menu_items} USING (menu_item_id)
) AS orphans(table_name, column_name, missing_value)
WHERE missing_value IS NOT NULL GROUP BY ALL
