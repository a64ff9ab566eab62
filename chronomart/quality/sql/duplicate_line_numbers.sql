SELECT order_id, line_number, count(*) AS duplicate_row_count
FROM {stg_order_lines} GROUP BY ALL HAVING duplicate_row_count >= 2
