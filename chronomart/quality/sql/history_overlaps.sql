SELECT customer_id AS entity_id, a.valid_from AS window_a_from, a.valid_to AS window_a_to,
    b.valid_from AS window_b_from, b.valid_to AS window_b_to
FROM {legacy_customer_history} a JOIN {legacy_customer_history} b USING (customer_id)
WHERE a.valid_from < b.valid_from AND b.valid_from < a.valid_to
