-- Listings, rated listings and mean rating per city and cost-for-two band.
WITH rows AS (
  SELECT listed_in_city AS city,
    CASE WHEN regexp_full_match(replace(approx_cost, ',', ''), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
         THEN TRY_CAST(trim(replace(approx_cost, ',', ''), ' ') AS DECIMAL(38,0)) END AS cost,
    CASE WHEN regexp_full_match(split_part(rate, '/', 1), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
         THEN TRY_CAST(trim(split_part(rate, '/', 1), ' ') AS DOUBLE) END AS rating
  FROM listings_raw WHERE listed_in_city IS NOT NULL
)
SELECT city,
  CASE WHEN cost < 300 THEN 'under 300' WHEN cost < 600 THEN '300-599' WHEN cost < 1000 THEN '600-999'
       ELSE '1000 and above' END AS cost_band,
  CAST(count(*) AS BIGINT) AS listings, CAST(count(rating) AS BIGINT) AS rated, avg(rating) AS avg_rating
FROM rows WHERE cost IS NOT NULL
GROUP BY 1, 2
