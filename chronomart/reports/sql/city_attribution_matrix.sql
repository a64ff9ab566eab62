SELECT city AS city_today, customer_city_at_order AS city_at_time_of_sale,
    ifnull(city <> customer_city_at_order, true) AS methods_disagree, count(*) AS line_count,
    sum(line_gross_revenue)::DECIMAL(28, 2) AS revenue
FROM {fct_order_lines} JOIN {dim_customer} USING (customer_key) GROUP BY ALL
