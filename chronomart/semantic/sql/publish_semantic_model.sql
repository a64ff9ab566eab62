SELECT 'order_lines' AS model_table, 'fct_order_lines' AS mart_table, 'order_line_key' AS primary_key,
    count(*) AS row_count, count(DISTINCT order_line_key) AS distinct_keys, NULL::BIGINT AS unmatched_lines
FROM {fct_order_lines}
UNION ALL SELECT 'customers', 'dim_customer', 'customer_key', count(*), count(DISTINCT customer_key),
    (SELECT count(*) FROM {fct_order_lines} ANTI JOIN {dim_customer} USING (customer_key)) FROM {dim_customer}
UNION ALL SELECT 'trucks', 'dim_truck', 'truck_key', count(*), count(DISTINCT truck_key),
    (SELECT count(*) FROM {fct_order_lines} ANTI JOIN {dim_truck} USING (truck_key)) FROM {dim_truck}
UNION ALL SELECT 'menu_items', 'dim_menu_item', 'menu_item_key', count(*), count(DISTINCT menu_item_key),
    (SELECT count(*) FROM {fct_order_lines} ANTI JOIN {dim_menu_item} USING (menu_item_key)) FROM {dim_menu_item}
UNION ALL SELECT 'locations', 'dim_location', 'location_key', count(*), count(DISTINCT location_key),
    (SELECT count(*) FROM {fct_order_lines} ANTI JOIN {dim_location} USING (location_key)) FROM {dim_location}
UNION ALL SELECT 'dates', 'dim_date', 'date_key', count(*), count(DISTINCT date_key),
    (SELECT count(*) FROM {fct_order_lines} ANTI JOIN {dim_date} USING (date_key)) FROM {dim_date}
