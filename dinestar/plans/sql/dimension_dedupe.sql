-- Stored facts with keys of repeated dimension members replaced by the smallest id of their match key.
WITH r AS (
  SELECT id, max(kept) AS kept FROM (
    SELECT restaurant_id AS id, min(restaurant_id) OVER (PARTITION BY trim(lower(name), ' '), trim(lower(url), ' ')) AS kept
    FROM known_restaurants WHERE name IS NOT NULL AND url IS NOT NULL) GROUP BY id
), p AS (
  SELECT id, max(kept) AS kept FROM (
    SELECT location_id AS id, min(location_id) OVER (PARTITION BY trim(phone, ' ')) AS kept
    FROM known_phones WHERE phone IS NOT NULL) GROUP BY id
), c AS (
  SELECT id, max(kept) AS kept FROM (
    SELECT cuisine_id AS id, min(cuisine_id) OVER (PARTITION BY trim(dishes_liked, ' '), trim(cuisines, ' ')) AS kept
    FROM known_cuisine_pairs WHERE dishes_liked IS NOT NULL AND cuisines IS NOT NULL) GROUP BY id
), t AS (
  SELECT id, max(kept) AS kept FROM (
    SELECT type_id AS id, min(type_id) OVER (PARTITION BY trim(listed_in_type, ' ')) AS kept
    FROM known_types WHERE listed_in_type IS NOT NULL) GROUP BY id
)
SELECT fact_id, coalesce(r.kept, restaurant_id) AS restaurant_id, coalesce(p.kept, location_id) AS location_id,
       coalesce(c.kept, cuisine_id) AS cuisine_id, coalesce(t.kept, type_id) AS type_id, cost_for_two, rating, votes
FROM known_facts
LEFT JOIN r ON r.id = restaurant_id LEFT JOIN p ON p.id = location_id
LEFT JOIN c ON c.id = cuisine_id LEFT JOIN t ON t.id = type_id
