SELECT table_name, column_name, amount::DECIMAL(28, 2) AS failing_value, count(*) AS occurrences FROM (
    SELECT 'stg_menu_items', 'current_sale_price_usd', current_sale_price_usd FROM {stg_menu_items}
    UNION ALL SELECT 'stg_menu_items', 'current_cost_of_goods_usd', current_cost_of_goods_usd FROM {stg_menu_items}
    UNION ALL SELECT 'stg_order_headers', 'discount_amount', discount_amount FROM {stg_order_headers}
    UNION ALL SELECT 'stg_order_lines', 'quantity', quantity FROM {stg_order_lines}
    UNION ALL SELECT 'stg_order_lines', 'unit_price_usd', unit_price_usd FROM {stg_order_lines}
    UNION ALL SELECT 'stg_order_lines', 'line_gross_revenue', line_gross_revenue FROM {stg_order_lines}
) AS amounts(table_name, column_name, amount)
WHERE amount < 0 GROUP BY ALL
