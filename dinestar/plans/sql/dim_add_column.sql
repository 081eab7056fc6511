-- The restaurant dimension with a NULL load stamp.
SELECT CAST(row_number() OVER (ORDER BY name NULLS FIRST, address NULLS FIRST, online_order NULLS FIRST,
                                        book_table NULLS FIRST, url NULLS FIRST) AS BIGINT) AS restaurant_id,
       name, address, online_order, book_table, url, CAST(NULL AS TIMESTAMP) AS created_at
FROM (SELECT DISTINCT name, address, online_order, book_table, url FROM listings_raw)
