-- Backfilled and re-stamped restaurants added since 2024-11-01 00:00:00.
WITH stamped AS (
  SELECT restaurant_id, name, address, coalesce(created_at, TIMESTAMP '2025-02-01 00:00:00') AS created_at
  FROM known_restaurants
  UNION ALL
  SELECT CAST((SELECT coalesce(max(restaurant_id), 0) FROM known_restaurants)
              + row_number() OVER (ORDER BY name NULLS FIRST, address NULLS FIRST, online_order NULLS FIRST,
                                            book_table NULLS FIRST, url NULLS FIRST) AS BIGINT),
         name, address, TIMESTAMP '2025-02-01 00:00:00'
  FROM (SELECT DISTINCT name, address, online_order, book_table, url FROM listings_raw)
)
SELECT restaurant_id, name, address, created_at FROM stamped
WHERE created_at >= TIMESTAMP '2025-02-01 00:00:00' - INTERVAL 3 MONTH
ORDER BY created_at DESC
