WITH own AS (
    SELECT table_name, (count(*) FILTER (status = 'error'))::INT AS errors,
        (count(*) FILTER (status = 'warn'))::INT AS warnings
    FROM (FROM {staging_checks} UNION ALL FROM {dimension_checks} UNION ALL FROM {fact_checks}) GROUP BY ALL
), decided AS (
    SELECT *, list_has_any((SELECT ifnull(list(table_name), []) FROM own WHERE errors > 0), CASE
        WHEN table_name IN ('dim_location', 'dim_truck', 'dim_truck_history') THEN ['stg_locations']
        WHEN table_name = 'dim_menu_item' THEN ['stg_menu_items']
        WHEN table_name LIKE 'fct%' THEN ['stg_order_headers', 'stg_order_lines', 'stg_locations', 'stg_menu_items']
        WHEN table_name LIKE 'agg%' THEN [
            'stg_order_headers', 'stg_order_lines', 'stg_locations', 'stg_menu_items',
            'fct_orders', 'fct_order_lines', 'dim_truck', 'dim_date'
        ]
        ELSE [] END) AS skipped
    FROM own
)
SELECT table_name,
    CASE WHEN skipped THEN 'skipped' WHEN errors > 0 THEN 'failed' WHEN warnings > 0 THEN 'warned' ELSE 'passed' END
        AS status,
    if(skipped, NULL, errors) AS error_checks, if(skipped, NULL, warnings) AS warn_checks,
    NOT skipped AND errors = 0 AS published
FROM decided
