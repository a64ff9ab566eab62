SELECT order_id, o.order_date, gross_revenue, effective_loaded_at, location_city, reporting_region, merged_in_run
FROM {merge_fct_orders} o
LEFT JOIN (
    SELECT *, 2 AS merged_in_run FROM {orders_cleaned@2026-03-25 07:00} UNION ALL SELECT *, 3 FROM {orders_cleaned}
) USING (order_id, merged_in_run)
