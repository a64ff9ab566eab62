WITH costed AS (
    SELECT l.*, ifnull(cost_of_goods_usd, 0) AS cost
    FROM {fct_order_lines} l LEFT JOIN {raw_menu_item} m ON m.menu_item_id = l.menu_item_id AND _op <> 'D'
    QUALIFY row_number() OVER (
        PARTITION BY order_line_id
        ORDER BY if(_loaded_at <= order_ts, (_loaded_at, _seq), NULL) DESC NULLS LAST, _loaded_at, _seq
    ) = 1
)
SELECT menu_item_id, count(*) AS line_count, ifnull(sum(line_gross_revenue), 0)::DECIMAL(28, 2) AS gross_revenue,
    ifnull(sum(line_cogs), 0)::DECIMAL(28, 2) AS cogs_current,
    ifnull(sum(quantity::DECIMAL(20, 0) * cost), 0)::DECIMAL(28, 2) AS cogs_at_sale,
    (cogs_at_sale - cogs_current)::DECIMAL(28, 2) AS margin_restated_by
FROM costed GROUP BY 1
