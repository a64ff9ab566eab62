SELECT order_ts::DATE AS order_date, count(*) AS order_count, count(DISTINCT _loaded_at::DATE) AS distinct_load_dates,
    min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
FROM {current_order_headers} GROUP BY ALL
