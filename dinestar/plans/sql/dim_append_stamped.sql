-- Stored restaurants plus every distinct raw restaurant stamped 2025-02-01, keys above the stored maximum.
SELECT restaurant_id, name, address, online_order, book_table, url, created_at FROM known_restaurants
UNION ALL
SELECT CAST((SELECT coalesce(max(restaurant_id), 0) FROM known_restaurants)
            + row_number() OVER (ORDER BY name NULLS FIRST, address NULLS FIRST, online_order NULLS FIRST,
                                          book_table NULLS FIRST, url NULLS FIRST) AS BIGINT),
       name, address, online_order, book_table, url, TIMESTAMP '2025-02-01 00:00:00'
FROM (SELECT DISTINCT name, address, online_order, book_table, url FROM listings_raw)
