-- Listings taking both online orders and bookings (trimmed flags).
SELECT name, address, online_order, book_table, cuisines, approx_cost
FROM listings_raw
WHERE lower(trim(online_order, ' ')) = 'yes' AND lower(trim(book_table, ' ')) = 'yes'
