SELECT order_id, customer_id, truck_id, order_date, order_status, line_count, total_units, gross_revenue,
    discount_amount, net_revenue, effective_loaded_at
FROM {fct_orders}
