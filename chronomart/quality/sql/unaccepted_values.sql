SELECT 'stg_customers' AS table_name, 'loyalty_tier' AS column_name, loyalty_tier AS failing_value,
    count(*) AS occurrences
FROM {stg_customers} WHERE loyalty_tier NOT IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM') GROUP BY loyalty_tier
UNION ALL SELECT 'stg_trucks', 'truck_status', truck_status, count(*)
FROM {stg_trucks} WHERE truck_status NOT IN ('ACTIVE', 'MAINTENANCE', 'RETIRED') GROUP BY truck_status
UNION ALL SELECT 'stg_order_headers', 'order_status', order_status, count(*)
FROM {stg_order_headers} WHERE order_status NOT IN ('COMPLETED', 'CANCELLED') GROUP BY order_status
