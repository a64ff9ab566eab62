WITH ids AS (
    SELECT feed, id, _loaded_at::DATE + (_loaded_at::TIME > '07:00')::INT AS batch_date, count(*) AS changes,
        last(_op ORDER BY _loaded_at, _seq) <> 'D' AS is_there
    FROM {all_changes} GROUP BY ALL
), steps AS (
    SELECT *, lag(is_there, 1, false) OVER (PARTITION BY feed, id ORDER BY batch_date) AS was_there FROM ids
)
SELECT feed AS source_table, batch_date, sum(changes)::BIGINT AS changes,
    count(*) FILTER (is_there > was_there) AS inserted, count(*) FILTER (is_there AND was_there) AS updated,
    count(*) FILTER (is_there < was_there) AS deleted,
    (sum(sum(is_there::INT - was_there::INT)) OVER (PARTITION BY feed ORDER BY batch_date))::BIGINT AS rows_after
FROM steps GROUP BY feed, batch_date
