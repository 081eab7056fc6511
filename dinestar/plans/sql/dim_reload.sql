-- Stored members of the four dimensions plus every distinct raw member appended again.
SELECT 'restaurant' AS dimension, restaurant_id AS member_id, name AS a1, address AS a2, online_order AS a3,
       book_table AS a4, url AS a5 FROM known_restaurants
UNION ALL
SELECT 'restaurant', CAST((SELECT coalesce(max(restaurant_id), 0) FROM known_restaurants)
            + row_number() OVER (ORDER BY name NULLS FIRST, address NULLS FIRST, online_order NULLS FIRST,
                                          book_table NULLS FIRST, url NULLS FIRST) AS BIGINT),
       name, address, online_order, book_table, url
FROM (SELECT DISTINCT name, address, online_order, book_table, url FROM listings_raw)
UNION ALL
SELECT 'phone', location_id, phone, NULL, NULL, NULL, NULL FROM known_phones
UNION ALL
SELECT 'phone', CAST((SELECT coalesce(max(location_id), 0) FROM known_phones)
            + row_number() OVER (ORDER BY phone NULLS FIRST) AS BIGINT), phone, NULL, NULL, NULL, NULL
FROM (SELECT DISTINCT phone FROM listings_raw)
UNION ALL
SELECT 'cuisine', cuisine_id, dishes_liked, cuisines, NULL, NULL, NULL FROM known_cuisine_pairs
UNION ALL
SELECT 'cuisine', CAST((SELECT coalesce(max(cuisine_id), 0) FROM known_cuisine_pairs)
            + row_number() OVER (ORDER BY dish_liked NULLS FIRST, cuisines NULLS FIRST) AS BIGINT),
       dish_liked, cuisines, NULL, NULL, NULL
FROM (SELECT DISTINCT dish_liked, cuisines FROM listings_raw)
UNION ALL
SELECT 'type', type_id, listed_in_type, NULL, NULL, NULL, NULL FROM known_types
UNION ALL
SELECT 'type', CAST((SELECT coalesce(max(type_id), 0) FROM known_types)
            + row_number() OVER (ORDER BY listed_in_type NULLS FIRST) AS BIGINT), listed_in_type, NULL, NULL, NULL, NULL
FROM (SELECT DISTINCT listed_in_type FROM listings_raw)
