SELECT customer_tier_at_order AS tier_at_time_of_sale, loyalty_tier AS tier_today, count(*) AS line_count,
    sum(line_gross_revenue)::DECIMAL(28, 2) AS revenue
FROM {fct_order_lines} JOIN {dim_customer} USING (customer_key) GROUP BY ALL
