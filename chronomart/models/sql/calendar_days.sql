SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS date_day, year(d)::INT AS year_number,
    quarter(d)::INT AS quarter_number, month(d)::INT AS month_number, strftime(d, '%b') AS month_name,
    day(d)::INT AS day_of_month, strftime(d, '%w')::INT AS day_of_week_number,
    strftime(d, '%a') AS day_of_week_name, week(d)::INT AS week_of_year, strftime(d, '%Y-%m') AS year_month,
    make_date(year(d), month(d), 1) AS month_start_date, last_day(d) AS month_end_date,
    make_date(year(d), 3 * quarter(d) - 2, 1) AS quarter_start_date, isodow(d) > 5 AS is_weekend,
    d = DATE '2026-04-02' AS is_today
FROM (
    SELECT unnest(generate_series(
        make_date(least(2026, year(min(order_ts))), 1, 1),
        make_date(greatest(2028, year(max(order_ts))), 12, 31),
        INTERVAL 1 DAY
    )) AS d
    FROM {raw_order_header}
)
