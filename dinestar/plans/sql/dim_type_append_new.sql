-- Stored types plus trimmed raw types whose lower-cased form is NOT IN the normalised stored types.
WITH candidates AS (
  SELECT DISTINCT trim(listed_in_type, ' ') AS t FROM listings_raw
), added AS (
  SELECT t FROM candidates
  WHERE t IS NOT NULL AND lower(t) NOT IN (SELECT trim(lower(listed_in_type), ' ') FROM known_types)
)
SELECT type_id, listed_in_type FROM known_types
UNION ALL
SELECT CAST((SELECT coalesce(max(type_id), 0) FROM known_types) + row_number() OVER (ORDER BY t) AS BIGINT), t
FROM added
