-- Distinct raw phone texts keyed 1..n in ascending order, NULL first.
SELECT CAST(row_number() OVER (ORDER BY phone NULLS FIRST) AS BIGINT) AS location_id, phone
FROM (SELECT DISTINCT phone FROM listings_raw)
