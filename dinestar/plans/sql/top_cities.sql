-- Listings per city.
SELECT listed_in_city AS city, CAST(count(*) AS BIGINT) AS total_restaurants
FROM listings_raw
WHERE listed_in_city IS NOT NULL
GROUP BY listed_in_city
ORDER BY total_restaurants DESC
