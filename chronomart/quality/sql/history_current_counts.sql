SELECT customer_id AS entity_id, count(*) FILTER (is_current) AS current_version_count,
    count(*) AS total_version_count,
    if(current_version_count = 0, 'NO current version', 'MULTIPLE current versions') AS failure_reason
FROM {legacy_customer_history} WHERE is_deleted_in_source = false
GROUP BY customer_id HAVING current_version_count <> 1
