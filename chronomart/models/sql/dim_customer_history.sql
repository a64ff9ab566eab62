SELECT md5(customer_id || '||' || v.valid_from) AS customer_history_key, md5(customer_id::TEXT) AS customer_key,
    customer_id, first_name, last_name, full_name, email, phone, city, postal_code, country, loyalty_tier,
    tier_rank AS loyalty_tier_rank, sign_up_date, marketing_opt_in, version_number,
    effective_from AS valid_from, valid_to, is_current, is_latest_version, is_deleted_in_source,
    (least(valid_to::DATE, DATE '2026-04-02') - effective_from::DATE)::INT AS version_duration_days
FROM {customer_versions} v LEFT JOIN {loyalty_tier_benefit} USING (loyalty_tier)
