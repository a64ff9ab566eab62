SELECT md5(location_id::TEXT) AS location_key, location_id, location_name, street, city, l.region, country,
    c.region AS reporting_region, currency_code AS reporting_currency, latitude, longitude
FROM {stg_locations} l LEFT JOIN {country_region} c USING (country)
