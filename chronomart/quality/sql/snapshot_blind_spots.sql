WITH pairs AS (
    SELECT 'raw_customer' AS source_table, customer_id AS entity_id, to_json(h) AS kept, to_json(s) AS actual,
        unnest(['first_name', 'last_name', 'phone', 'country', 'sign_up_date']) AS column_name
    FROM {snapshot_customers} h JOIN {current_customers} s USING (customer_id) WHERE valid_to = '9999-12-31'
    UNION ALL
    SELECT 'raw_truck', truck_id, to_json(h), to_json(s), unnest([
        'truck_name', 'make', 'model', 'year', 'primary_location_id', 'franchisee_name', 'menu_type_id', 'truck_status'
    ])
    FROM {snapshot_trucks} h JOIN {current_trucks} s USING (truck_id) WHERE valid_to = '9999-12-31'
)
SELECT source_table, entity_id, column_name, kept ->> column_name AS history_value,
    actual ->> column_name AS source_value
FROM pairs WHERE history_value IS DISTINCT FROM source_value
