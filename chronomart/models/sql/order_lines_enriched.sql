SELECT order_line_id, order_id, menu_item_id, line_number, item_name, item_category, menu_type_id, is_healthy,
    quantity, unit_price_usd, line_gross_revenue,
    (quantity::DECIMAL(20, 0) * ifnull(current_cost_of_goods_usd, 0))::DECIMAL(28, 2) AS line_cogs,
    (line_gross_revenue - line_cogs)::DECIMAL(28, 2) AS line_gross_margin, current_sale_price_usd, loaded_at
FROM {stg_order_lines} LEFT JOIN {stg_menu_items} USING (menu_item_id)
