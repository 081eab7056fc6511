-- Stored restaurants stamped on or after 2024-11-01 00:00:00 (as_of 2025-02-01 minus three months).
SELECT restaurant_id, name, address, created_at
FROM known_restaurants
WHERE created_at >= TIMESTAMP '2025-02-01 00:00:00' - INTERVAL 3 MONTH
ORDER BY created_at DESC
