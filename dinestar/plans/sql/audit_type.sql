-- Raw types whose normalised form is NOT IN the normalised stored types.
SELECT DISTINCT listed_in_type FROM listings_raw
WHERE trim(lower(listed_in_type), ' ') NOT IN (SELECT trim(lower(listed_in_type), ' ') FROM known_types)
