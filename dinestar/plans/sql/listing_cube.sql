-- Listings, distinct restaurants and mean cost (commas removed) for every subset of three groupings.
WITH listing AS (
  SELECT listed_in_city AS city, listed_in_type AS type, rest_type AS place, trim(lower(url), ' ') AS url_key,
         CASE WHEN regexp_full_match(replace(approx_cost, ',', ''), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
              THEN TRY_CAST(trim(replace(approx_cost, ',', ''), ' ') AS DECIMAL(38,0)) END AS cost
  FROM listings_raw
)
SELECT grouping(city) = 0 AS by_city, grouping(type) = 0 AS by_type, grouping(place) = 0 AS by_place, city, type, place,
       CAST(count(*) AS BIGINT) AS listings, CAST(count(DISTINCT url_key) AS BIGINT) AS restaurants,
       CASE WHEN count(cost) > 0 THEN
         CAST(CAST(sign(sum(cost)) * ((200 * CAST(abs(sum(cost)) AS HUGEINT) + count(cost)) // (2 * count(cost))) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(38,2))
       END AS avg_cost
FROM listing
GROUP BY CUBE (city, type, place)
