SELECT *, (SELECT count(DISTINCT id) FROM {all_changes} WHERE feed = source_table) - current_rows AS deleted_ids
FROM (
    SELECT 'raw_customer' AS source_table, count(*) AS current_rows FROM {stg_customers}
    UNION ALL SELECT 'raw_truck', count(*) FROM {stg_trucks}
    UNION ALL SELECT 'raw_location', count(*) FROM {stg_locations}
    UNION ALL SELECT 'raw_menu_item', count(*) FROM {stg_menu_items}
    UNION ALL SELECT 'raw_order_header', count(*) FROM {stg_order_headers}
    UNION ALL SELECT 'raw_order_line', count(*) FROM {stg_order_lines}
)
