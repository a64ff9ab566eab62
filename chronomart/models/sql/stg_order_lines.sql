SELECT order_line_id, order_id, menu_item_id, line_number, quantity, unit_price_usd,
    (quantity::DECIMAL(20, 0) * unit_price_usd)::DECIMAL(28, 2) AS line_gross_revenue, _loaded_at AS loaded_at
FROM {raw_order_line}
QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY _loaded_at DESC, _seq DESC) = 1 AND _op <> 'D'
