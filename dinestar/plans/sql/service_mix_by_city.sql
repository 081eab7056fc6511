-- Per city: listings, online orders, bookings and both (trimmed flags).
SELECT listed_in_city AS city, CAST(count(*) AS BIGINT) AS listings,
  CAST(sum(CASE WHEN lower(trim(online_order, ' ')) = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS online,
  CAST(sum(CASE WHEN lower(trim(book_table, ' ')) = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS booking,
  CAST(sum(CASE WHEN lower(trim(online_order, ' ')) = 'yes' AND lower(trim(book_table, ' ')) = 'yes' THEN 1 ELSE 0 END) AS BIGINT) AS both
FROM listings_raw
WHERE listed_in_city IS NOT NULL
GROUP BY listed_in_city
