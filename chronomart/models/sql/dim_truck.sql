SELECT md5(truck_id::TEXT) AS truck_key, truck_id, truck_name, make, model, model_year, franchisee_name,
    menu_type_id, truck_status, truck_status = 'ACTIVE' AS is_active, primary_location_id,
    location_name AS primary_location_name, city AS primary_location_city, region AS primary_location_region,
    version_number AS current_version_number, valid_from AS current_version_from, source_updated_at
FROM {truck_versions} LEFT JOIN {dim_location} ON location_id = primary_location_id
WHERE is_current
