SELECT truck_id, truck_status, min(valid_from) AS spell_start,
    if(bool_or(is_current), NULL, max(valid_to)) AS spell_end, count(*) AS version_count,
    (ifnull(spell_end::DATE, DATE '2026-04-02') - spell_start::DATE)::INT AS duration_days
FROM (
    SELECT *, version_number - row_number() OVER (PARTITION BY truck_id, truck_status ORDER BY valid_from) AS island
    FROM {truck_versions}
) GROUP BY truck_id, truck_status, island
