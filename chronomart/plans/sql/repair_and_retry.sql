SELECT order_date, count(*) FILTER (served) AS published_lines,
    ifnull(sum(line_gross_revenue) FILTER (served), 0)::DECIMAL(28, 2) AS published_revenue,
    count(*) FILTER (NOT served) AS quarantined_lines,
    ifnull(sum(line_gross_revenue) FILTER (NOT served), 0)::DECIMAL(28, 2) AS quarantined_revenue
FROM (
    SELECT order_date, line_gross_revenue, true AS served
    FROM {fct_order_lines} ANTI JOIN {invalid_lines} USING (order_line_id)
    UNION ALL
    SELECT order_date, line_gross_revenue, false FROM {invalid_lines} LEFT JOIN {stg_order_headers} USING (order_id)
) GROUP BY ALL
