SELECT md5(customer_id::TEXT) AS customer_key, customer_id, first_name, last_name, full_name, email, phone,
    city, postal_code, country, region, sign_up_date, marketing_opt_in, loyalty_tier,
    tier_rank AS loyalty_tier_rank, discount_pct AS loyalty_discount_pct,
    version_number AS current_version_number, valid_from AS current_version_from, is_deleted_in_source
FROM {customer_versions}
LEFT JOIN {loyalty_tier_benefit} USING (loyalty_tier)
LEFT JOIN {country_region} USING (country)
WHERE is_latest_version
