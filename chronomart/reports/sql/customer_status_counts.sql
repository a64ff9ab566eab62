SELECT count(DISTINCT customer_id) AS all_customers, count(*) FILTER (valid_to = '9999-12-31') AS active_customers,
    all_customers - active_customers AS erased_customers
FROM {snapshot_customers}
