-- Distinct phone and type values on both sides.
SELECT DISTINCT 'phone' AS attribute, 'raw' AS side, trim(phone, ' ') AS value FROM listings_raw
UNION ALL SELECT DISTINCT 'phone', 'dimension', trim(phone, ' ') FROM known_phones
UNION ALL SELECT DISTINCT 'type', 'raw', listed_in_type FROM listings_raw
UNION ALL SELECT DISTINCT 'type', 'dimension', listed_in_type FROM known_types
