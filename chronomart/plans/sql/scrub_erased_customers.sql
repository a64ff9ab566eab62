SELECT h.customer_history_key, h.customer_id, p.first_name, p.last_name, p.full_name, p.email, p.phone,
    p.postal_code, h.city, h.country, h.loyalty_tier, h.valid_from, h.valid_to, h.is_deleted_in_source
FROM {dim_customer_history} h
LEFT JOIN {dim_customer_history} p ON p.customer_history_key = h.customer_history_key AND NOT p.is_deleted_in_source
