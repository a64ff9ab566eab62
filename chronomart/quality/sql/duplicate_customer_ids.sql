SELECT customer_id, count(*) AS occurrences, count(DISTINCT x) AS distinct_rows
FROM {customer_extract} x GROUP BY customer_id HAVING count(*) > 1
