-- Listings taking online orders or bookings (untrimmed flags).
SELECT CAST(count(*) AS BIGINT) AS total_delivery_restaurants
FROM listings_raw
WHERE lower(online_order) = 'yes' OR lower(book_table) = 'yes'
