SELECT date_trunc('hour', _committed_at) AS window_start, count(*) AS deliveries, count(DISTINCT change) AS changes,
    count(DISTINCT change) FILTER (_op = 'I') AS inserts, count(DISTINCT change) FILTER (_op = 'U') AS updates,
    count(DISTINCT change) FILTER (_op = 'D') AS deletes,
    count(DISTINCT change) FILTER (least(quantity, unit_price_usd) < 0) AS negative_changes,
    count(DISTINCT change) FILTER (_committed_at - _loaded_at > INTERVAL 72 HOUR) AS stalled_changes
FROM (SELECT *, (order_line_id, _seq) AS change FROM {raw_order_line}) GROUP BY ALL
