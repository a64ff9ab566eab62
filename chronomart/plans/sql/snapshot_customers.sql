SELECT * EXCLUDE (valid_from, valid_to, is_deleted), md5(customer_id || '||' || valid_from) AS version_id,
    valid_from, valid_to
FROM {snapshot_tombstones} WHERE NOT is_deleted
