-- The ratio is worked out in whole cents, because dividing decimals gives a float here.
SELECT * EXCLUDE (n, d),
    (sign(n * d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) * 0.0001)::DECIMAL(28, 4) AS current_margin_pct
FROM (
    SELECT md5(menu_item_id::TEXT) AS menu_item_key, *,
        (current_sale_price_usd - current_cost_of_goods_usd)::DECIMAL(28, 2) AS current_unit_margin_usd,
        (current_unit_margin_usd * 100)::HUGEINT AS n, nullif(current_sale_price_usd * 100, 0)::HUGEINT AS d
    FROM {stg_menu_items}
)
