-- Distinct raw listing types keyed 1..n in ascending order, NULL first.
SELECT CAST(row_number() OVER (ORDER BY listed_in_type NULLS FIRST) AS BIGINT) AS type_id, listed_in_type
FROM (SELECT DISTINCT listed_in_type FROM listings_raw)
