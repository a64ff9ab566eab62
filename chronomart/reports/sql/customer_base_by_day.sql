SELECT run_time::DATE AS as_of_date, city, loyalty_tier, count(*) AS customer_count,
    count(*) FILTER (marketing_opt_in) AS opted_in_count
FROM generate_series(TIMESTAMP '2026-01-01 07:00', TIMESTAMP '2026-04-02 07:00', INTERVAL 1 DAY) AS runs(run_time)
JOIN {customer_versions} ON valid_from <= run_time AND run_time < valid_to
GROUP BY ALL
