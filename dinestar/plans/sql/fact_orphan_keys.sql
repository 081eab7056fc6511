-- Stored facts whose non-NULL keys point at no stored member.
SELECT fact_id, 'restaurant_id' AS key_column, restaurant_id AS key_value FROM known_facts
WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM known_restaurants)
UNION ALL
SELECT fact_id, 'location_id', location_id FROM known_facts
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM known_phones)
UNION ALL
SELECT fact_id, 'cuisine_id', cuisine_id FROM known_facts
WHERE cuisine_id IS NOT NULL AND cuisine_id NOT IN (SELECT cuisine_id FROM known_cuisine_pairs)
UNION ALL
SELECT fact_id, 'type_id', type_id FROM known_facts
WHERE type_id IS NOT NULL AND type_id NOT IN (SELECT type_id FROM known_types)
