WITH ranked AS (
    SELECT trading_city, item_name, sum(line_gross_revenue)::DECIMAL(28, 2) AS total_revenue,
        sum(line_gross_margin)::DECIMAL(28, 2) AS total_margin, count(DISTINCT order_id) AS order_count,
        (row_number() OVER (PARTITION BY trading_city ORDER BY total_margin DESC NULLS LAST, item_name NULLS LAST))::INT
            AS group_rank
    FROM {described_lines} WHERE order_date BETWEEN '2026-03-01' AND '2026-03-31'
    GROUP BY 1, 2 HAVING order_count >= 10
)
SELECT *, row_number() OVER (ORDER BY trading_city NULLS LAST, group_rank) AS position FROM ranked WHERE group_rank <= 3
