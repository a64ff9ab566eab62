WITH seen AS (
    SELECT *, _loaded_at::DATE + (_loaded_at::TIME > '07:00')::INT AS run_day FROM {raw_truck}
    QUALIFY row_number() OVER (PARTITION BY truck_id, run_day ORDER BY _loaded_at DESC, _seq DESC) = 1
        AND _op <> 'D' AND updated_at IS NOT NULL
)
SELECT * EXCLUDE (_loaded_at, _op, _seq, run_day), md5(truck_id || '||' || updated_at) AS version_id,
    updated_at AS valid_from,
    lead(updated_at, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY truck_id ORDER BY updated_at) AS valid_to
FROM seen s
WHERE NOT EXISTS (
    SELECT 1 FROM seen e WHERE e.truck_id = s.truck_id AND e.run_day < s.run_day AND e.updated_at >= s.updated_at
)
