SELECT * FROM {calendar_days}
WHERE year_number >= (SELECT year(min(order_date)) FROM {stg_order_headers})
    AND year_number <= (SELECT year(max(order_date)) FROM {stg_order_headers})
