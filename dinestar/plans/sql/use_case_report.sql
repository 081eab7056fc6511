-- The ten answers stacked as text: counts as digits, means with two decimals, whole ratings without decimals,
-- timestamps as yyyy-MM-dd HH:mm:ss.SSS.
WITH top AS (
  SELECT r.name, r.address, f.rating, f.votes
  FROM known_facts f JOIN known_restaurants r ON f.restaurant_id = r.restaurant_id
  WHERE f.rating IS NOT NULL
  ORDER BY f.rating DESC, f.votes DESC NULLS FIRST, r.name ASC NULLS LAST, r.address ASC NULLS LAST
  LIMIT 10
), tokens AS (
  SELECT listed_in_city AS city, trim(lower(unnest(string_split(cuisines, ','))), ' ') AS cuisine
  FROM listings_raw WHERE cuisines IS NOT NULL AND listed_in_city IS NOT NULL
), typed AS (
  SELECT listed_in_type AS t,
    CASE WHEN regexp_full_match(approx_cost, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(approx_cost, ' ') AS DECIMAL(38,0)) END AS cost
  FROM listings_raw
), budget AS (
  SELECT unnest(string_split(cuisines, ',')) AS token,
    CASE WHEN regexp_full_match(replace(approx_cost, ',', ''), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(replace(approx_cost, ',', ''), ' ') AS DECIMAL(38,0)) END AS cost
  FROM listings_raw WHERE approx_cost IS NOT NULL
), single AS (
  SELECT cuisines,
    CASE WHEN regexp_full_match(approx_cost, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(approx_cost, ' ') AS DECIMAL(38,0)) END AS cost
  FROM listings_raw WHERE trim(lower(cuisines), ' ') IN ('north indian', 'south indian')
)
SELECT 'Top Rated Restaurants' AS use_case, name AS column1, address AS column2,
       CASE WHEN rating = floor(rating) THEN CAST(CAST(rating AS BIGINT) AS VARCHAR) ELSE CAST(rating AS VARCHAR) END AS column3,
       CAST(votes AS VARCHAR) AS column4, CAST(NULL AS VARCHAR) AS column5 FROM top
UNION ALL
SELECT 'Top Cuisines per City', city, cuisine, CAST(count(*) AS VARCHAR), NULL, NULL FROM tokens GROUP BY city, cuisine
UNION ALL
SELECT 'Avg Cost per Type', t, CAST(CASE WHEN count(cost) > 0 THEN CAST(CAST(sign(sum(cost)) * ((200 * CAST(abs(sum(cost)) AS HUGEINT) + count(cost)) // (2 * count(cost))) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(38,2)) END AS VARCHAR), NULL, NULL, NULL FROM typed WHERE cost IS NOT NULL GROUP BY t
UNION ALL
SELECT 'Budget Cuisines', trim(token, ' '), CAST(CASE WHEN count(cost) > 0 THEN CAST(CAST(sign(sum(cost)) * ((200 * CAST(abs(sum(cost)) AS HUGEINT) + count(cost)) // (2 * count(cost))) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(38,2)) END AS VARCHAR), NULL, NULL, NULL FROM budget GROUP BY token
UNION ALL
SELECT 'Delivery & Missing Phones', CAST(count(*) AS VARCHAR),
       CAST(count(*) FILTER (WHERE phone IS NULL OR trim(phone, ' ') = '' OR phone ILIKE '%not%available%') AS VARCHAR),
       NULL, NULL, NULL
FROM listings_raw WHERE lower(online_order) = 'yes' OR lower(book_table) = 'yes'
UNION ALL
SELECT 'Both Services', name, address, online_order, book_table, approx_cost FROM listings_raw
WHERE lower(trim(online_order, ' ')) = 'yes' AND lower(trim(book_table, ' ')) = 'yes'
UNION ALL
SELECT 'North/South Indian', cuisines, CAST(CASE WHEN count(cost) > 0 THEN CAST(CAST(sign(sum(cost)) * ((200 * CAST(abs(sum(cost)) AS HUGEINT) + count(cost)) // (2 * count(cost))) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(38,2)) END AS VARCHAR), NULL, NULL, NULL FROM single GROUP BY cuisines
UNION ALL
SELECT 'Recently Added Restaurants', name, address, strftime(created_at, '%Y-%m-%d %H:%M:%S.%g'), NULL, NULL
FROM known_restaurants WHERE created_at >= TIMESTAMP '2025-02-01 00:00:00' - INTERVAL 3 MONTH
UNION ALL
SELECT 'Top Cities by Restaurant Count', listed_in_city, CAST(count(*) AS VARCHAR), NULL, NULL, NULL
FROM listings_raw WHERE listed_in_city IS NOT NULL GROUP BY listed_in_city
UNION ALL
SELECT 'Top Cities with Most Restaurants', listed_in_city, CAST(count(*) AS VARCHAR), NULL, NULL, NULL
FROM listings_raw WHERE listed_in_city IS NOT NULL GROUP BY listed_in_city
