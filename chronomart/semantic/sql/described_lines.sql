SELECT l.order_id, l.line_gross_revenue, l.line_cogs, l.line_gross_margin, l.quantity,
    c.full_name AS customer_name, c.city AS customer_city, c.loyalty_tier, c.region,
    t.truck_name, t.franchisee_name AS franchisee, t.truck_status, m.item_name, m.item_category, m.is_healthy,
    p.location_name, p.city AS trading_city, d.date_day AS order_date, d.month_name, d.day_of_week_name,
    d.is_weekend, l.order_channel_name AS order_channel
FROM {fct_order_lines} l
LEFT JOIN {dim_customer} c USING (customer_key)
LEFT JOIN {dim_truck} t USING (truck_key)
LEFT JOIN {dim_menu_item} m USING (menu_item_key)
LEFT JOIN {dim_location} p USING (location_key)
LEFT JOIN {dim_date} d USING (date_key)
