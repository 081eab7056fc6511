-- Names listed under at least two urls, with their urls, cities, listing types and rows.
SELECT trim(lower(name), ' ') AS name_key,
       CAST(count(DISTINCT trim(lower(url), ' ')) AS BIGINT) AS urls,
       CAST(count(DISTINCT listed_in_city) AS BIGINT) AS cities,
       CAST(count(DISTINCT trim(lower(listed_in_type), ' ')) AS BIGINT) AS types,
       CAST(count(*) AS BIGINT) AS listing_rows
FROM listings_raw
WHERE name IS NOT NULL
GROUP BY trim(lower(name), ' ')
HAVING count(DISTINCT trim(lower(url), ' ')) >= 2
