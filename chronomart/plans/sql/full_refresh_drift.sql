SELECT order_id, if(b.order_key IS NULL, 'added', if(a.order_key IS NULL, 'removed', 'changed')) AS drift,
    b.order_date AS order_date_before, a.order_date AS order_date_after,
    b.line_count AS line_count_before, a.line_count AS line_count_after,
    b.gross_revenue AS gross_revenue_before, a.gross_revenue AS gross_revenue_after,
    b.net_revenue AS net_revenue_before, a.net_revenue AS net_revenue_after,
    b.cogs AS cogs_before, a.cogs AS cogs_after
FROM {merge_fct_orders} b FULL JOIN {fct_orders} a USING (order_id)
WHERE (b.order_date, b.line_count, b.gross_revenue, b.net_revenue, b.cogs)
    IS DISTINCT FROM (a.order_date, a.line_count, a.gross_revenue, a.net_revenue, a.cogs)
