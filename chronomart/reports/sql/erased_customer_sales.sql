SELECT customer_id, order_date, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
    sum(line_gross_revenue)::DECIMAL(28, 2) AS revenue, max(customer_city_at_order) AS city_at_time_of_sale
FROM {fct_order_lines} JOIN {dim_customer} USING (customer_id) WHERE is_deleted_in_source GROUP BY ALL
