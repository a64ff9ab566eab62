-- Every customer's latest row at every daily run since their first, whether or not it changed.
WITH runs AS (
    SELECT customer_id, unnest(generate_series(
        min(_loaded_at)::DATE + INTERVAL 7 HOUR,
        (SELECT max(_loaded_at) FROM {raw_customer}) + INTERVAL 1 DAY,
        INTERVAL 1 DAY
    )) AS run_time
    FROM {raw_customer} GROUP BY customer_id
), loads AS (
    SELECT * FROM {raw_customer}
    QUALIFY row_number() OVER (PARTITION BY customer_id, _loaded_at ORDER BY _seq DESC) = 1
)
SELECT loads.*, run_time
FROM runs ASOF JOIN loads ON runs.customer_id = loads.customer_id AND run_time >= _loaded_at
