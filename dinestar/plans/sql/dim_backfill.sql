-- Stored restaurants with missing stamps set to 2025-02-01 00:00:00.
SELECT restaurant_id, name, address, online_order, book_table, url,
       coalesce(created_at, TIMESTAMP '2025-02-01 00:00:00') AS created_at
FROM known_restaurants
