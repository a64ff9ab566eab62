SELECT order_line_id, order_id, order_date, item_name, quantity, line_gross_revenue, order_loaded_at, line_loaded_at,
    (line_loaded_at::DATE - order_loaded_at::DATE)::INT AS days_between_order_and_correction
FROM {fct_order_lines} WHERE effective_loaded_at <> order_loaded_at
