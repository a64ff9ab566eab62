WITH first_run AS (
    SELECT *, 1 AS merged_in_run FROM {fct_order_lines@2026-03-18 07:00}
), second_run AS (
    SELECT * FROM (
        SELECT * FROM first_run
        UNION ALL SELECT *, 2 FROM {fct_order_lines@2026-03-25 07:00}
        WHERE effective_loaded_at + INTERVAL 3 DAY > (SELECT ifnull(max(effective_loaded_at), '-infinity') FROM first_run)
    ) QUALIFY merged_in_run = max(merged_in_run) OVER (PARTITION BY order_line_id)
), third_run AS (
    SELECT * FROM (
        SELECT * FROM second_run
        UNION ALL SELECT *, 3 FROM {fct_order_lines}
        WHERE effective_loaded_at + INTERVAL 3 DAY > (SELECT ifnull(max(effective_loaded_at), '-infinity') FROM second_run)
    ) QUALIFY merged_in_run = max(merged_in_run) OVER (PARTITION BY order_line_id)
)
SELECT 1 AS run_number, * FROM first_run UNION ALL SELECT 2, * FROM second_run UNION ALL SELECT 3, * FROM third_run
