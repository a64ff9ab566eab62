SELECT menu_item_id, m.item_name, unit_price_usd, current_sale_price_usd, count(*) AS line_count,
    ifnull(sum(quantity), 0)::BIGINT AS units, (units * unit_price_usd)::DECIMAL(28, 2) AS revenue,
    (units * current_sale_price_usd)::DECIMAL(28, 2) AS revenue_at_current_price, max(order_date) AS last_sold_date
FROM {fct_order_lines} JOIN {dim_menu_item} m USING (menu_item_id)
WHERE unit_price_usd <> current_sale_price_usd GROUP BY 1, 2, 3, 4
