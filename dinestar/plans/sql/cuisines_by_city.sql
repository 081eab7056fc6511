-- Cuisine mentions per city.
SELECT trim(lower(tok), ' ') AS cuisine, city, CAST(count(*) AS BIGINT) AS total_orders
FROM (
  SELECT unnest(string_split(cuisines, ',')) AS tok, listed_in_city AS city
  FROM listings_raw
  WHERE cuisines IS NOT NULL AND listed_in_city IS NOT NULL
)
GROUP BY city, trim(lower(tok), ' ')
ORDER BY city, total_orders DESC
