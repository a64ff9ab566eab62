SELECT source_table, max_loaded_at, epoch(TIMESTAMP '2026-04-02 14:00' - max_loaded_at) / 3600 AS age_hours,
    if(source_table = 'raw_order_header', 30, 36) AS warn_after_hours,
    if(source_table = 'raw_order_header', 48, 72) AS error_after_hours,
    CASE WHEN age_hours IS NULL OR age_hours > error_after_hours THEN 'error'
        WHEN age_hours > warn_after_hours THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT 'raw_customer' AS source_table, max(loaded_at) AS max_loaded_at FROM {stg_customers}
    UNION ALL SELECT 'raw_truck', max(loaded_at) FROM {stg_trucks}
    UNION ALL SELECT 'raw_location', max(loaded_at) FROM {stg_locations}
    UNION ALL SELECT 'raw_menu_item', max(_loaded_at) FROM {raw_menu_item} SEMI JOIN {stg_menu_items} USING (menu_item_id)
    UNION ALL SELECT 'raw_order_header', max(loaded_at) FROM {stg_order_headers}
    UNION ALL SELECT 'raw_order_line', max(loaded_at) FROM {stg_order_lines}
)
