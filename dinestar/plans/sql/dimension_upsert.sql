-- Stored members of the four dimensions plus raw members whose match key is new (no NULL in the key).
WITH r_new AS (
  SELECT DISTINCT name, address, online_order, book_table, url FROM listings_raw r
  WHERE r.name IS NOT NULL AND r.url IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM known_restaurants s
                    WHERE trim(lower(s.name), ' ') = trim(lower(r.name), ' ') AND trim(lower(s.url), ' ') = trim(lower(r.url), ' '))
), p_new AS (
  SELECT DISTINCT phone FROM listings_raw r
  WHERE r.phone IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known_phones s WHERE trim(s.phone, ' ') = trim(r.phone, ' '))
), c_new AS (
  SELECT DISTINCT dish_liked, cuisines FROM listings_raw r
  WHERE r.dish_liked IS NOT NULL AND r.cuisines IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM known_cuisine_pairs s
                    WHERE trim(s.dishes_liked, ' ') = trim(r.dish_liked, ' ') AND trim(s.cuisines, ' ') = trim(r.cuisines, ' '))
), t_new AS (
  SELECT DISTINCT listed_in_type FROM listings_raw r
  WHERE r.listed_in_type IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM known_types s WHERE trim(s.listed_in_type, ' ') = trim(r.listed_in_type, ' '))
)
SELECT 'restaurant' AS dimension, restaurant_id AS member_id, name AS a1, address AS a2, online_order AS a3,
       book_table AS a4, url AS a5, created_at FROM known_restaurants
UNION ALL
SELECT 'restaurant', CAST((SELECT coalesce(max(restaurant_id), 0) FROM known_restaurants)
            + row_number() OVER (ORDER BY name NULLS FIRST, address NULLS FIRST, online_order NULLS FIRST,
                                          book_table NULLS FIRST, url NULLS FIRST) AS BIGINT),
       name, address, online_order, book_table, url, TIMESTAMP '2025-02-01 00:00:00' FROM r_new
UNION ALL
SELECT 'phone', location_id, phone, NULL, NULL, NULL, NULL, NULL FROM known_phones
UNION ALL
SELECT 'phone', CAST((SELECT coalesce(max(location_id), 0) FROM known_phones)
            + row_number() OVER (ORDER BY phone NULLS FIRST) AS BIGINT), phone, NULL, NULL, NULL, NULL, NULL FROM p_new
UNION ALL
SELECT 'cuisine', cuisine_id, dishes_liked, cuisines, NULL, NULL, NULL, NULL FROM known_cuisine_pairs
UNION ALL
SELECT 'cuisine', CAST((SELECT coalesce(max(cuisine_id), 0) FROM known_cuisine_pairs)
            + row_number() OVER (ORDER BY dish_liked NULLS FIRST, cuisines NULLS FIRST) AS BIGINT),
       dish_liked, cuisines, NULL, NULL, NULL, NULL FROM c_new
UNION ALL
SELECT 'type', type_id, listed_in_type, NULL, NULL, NULL, NULL, NULL FROM known_types
UNION ALL
SELECT 'type', CAST((SELECT coalesce(max(type_id), 0) FROM known_types)
            + row_number() OVER (ORDER BY listed_in_type NULLS FIRST) AS BIGINT), listed_in_type, NULL, NULL, NULL, NULL, NULL
FROM t_new
