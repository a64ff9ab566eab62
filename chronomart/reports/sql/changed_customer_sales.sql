SELECT customer_id, full_name, customer_city_at_order AS city_then, city AS city_now,
    customer_tier_at_order AS tier_then, loyalty_tier AS tier_now, count(*) AS affected_lines,
    sum(line_gross_revenue)::DECIMAL(28, 2) AS affected_revenue
FROM {fct_order_lines} JOIN {dim_customer} USING (customer_id) WHERE customer_has_changed_since GROUP BY ALL
