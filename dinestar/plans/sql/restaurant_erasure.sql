-- Stored restaurants without a listing, their facts, and the phones that only these facts used.
WITH gone AS (
  SELECT restaurant_id FROM known_restaurants
  WHERE url IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listings_raw r WHERE trim(lower(r.url), ' ') = trim(lower(known_restaurants.url), ' '))
), lost AS (
  SELECT fact_id, location_id FROM known_facts WHERE restaurant_id IN (SELECT restaurant_id FROM gone)
), remaining AS (
  SELECT location_id FROM known_facts f WHERE NOT EXISTS (SELECT 1 FROM gone g WHERE g.restaurant_id = f.restaurant_id)
)
SELECT 'known_restaurants' AS table_name, restaurant_id AS id FROM gone
UNION ALL SELECT 'known_facts', fact_id FROM lost
UNION ALL SELECT 'known_phones', location_id FROM known_phones
WHERE location_id IN (SELECT location_id FROM lost) AND location_id NOT IN (SELECT location_id FROM remaining WHERE location_id IS NOT NULL)
