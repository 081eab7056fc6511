-- Four replayed loads: inner facts 17 times (once, then 16 times against doubled dimensions) plus left facts of named rows.
WITH dr AS (SELECT DISTINCT name, address, online_order, book_table, url FROM listings_raw),
dp AS (SELECT DISTINCT phone FROM listings_raw),
dc AS (SELECT DISTINCT dish_liked AS dishes_liked, cuisines FROM listings_raw),
dt AS (SELECT DISTINCT listed_in_type FROM listings_raw),
first AS (SELECT dr.name, dr.url, dp.phone, dc.dishes_liked, dc.cuisines, dt.listed_in_type,
  TRY_CAST(CASE WHEN regexp_full_match(r.approx_cost, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(r.approx_cost, ' ') AS DECIMAL(38,0)) END AS BIGINT) AS cost_for_two,
  CAST(CASE WHEN regexp_full_match(split_part(r.rate, '/', 1), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(split_part(r.rate, '/', 1), ' ') AS DECIMAL(38,0)) END AS DOUBLE) AS rating,
  TRY_CAST(CASE WHEN regexp_full_match(r.votes, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(r.votes, ' ') AS DECIMAL(38,0)) END AS BIGINT) AS votes
  FROM listings_raw r JOIN dr ON trim(lower(r.name), ' ') = trim(lower(dr.name), ' ') AND trim(lower(r.url), ' ') = trim(lower(dr.url), ' ')
  JOIN dp ON trim(r.phone, ' ') = trim(dp.phone, ' ')
  JOIN dc ON trim(r.dish_liked, ' ') = trim(dc.dishes_liked, ' ') AND trim(r.cuisines, ' ') = trim(dc.cuisines, ' ')
  JOIN dt ON trim(r.listed_in_type, ' ') = trim(dt.listed_in_type, ' ')),
second AS (SELECT dr.name, dr.url, dp.phone, dc.dishes_liked, dc.cuisines, dt.listed_in_type,
  TRY_CAST(CASE WHEN regexp_full_match(r.approx_cost, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(r.approx_cost, ' ') AS DECIMAL(38,0)) END AS BIGINT) AS cost_for_two,
  CAST(CASE WHEN regexp_full_match(split_part(r.rate, '/', 1), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(split_part(r.rate, '/', 1), ' ') AS DECIMAL(38,0)) END AS DOUBLE) AS rating,
  TRY_CAST(CASE WHEN regexp_full_match(r.votes, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(r.votes, ' ') AS DECIMAL(38,0)) END AS BIGINT) AS votes
  FROM listings_raw r LEFT JOIN dr ON trim(lower(r.name), ' ') = trim(lower(dr.name), ' ') AND trim(lower(r.url), ' ') = trim(lower(dr.url), ' ')
  LEFT JOIN dp ON trim(r.phone, ' ') = trim(dp.phone, ' ')
  LEFT JOIN dc ON trim(r.dish_liked, ' ') = trim(dc.dishes_liked, ' ') AND trim(r.cuisines, ' ') = trim(dc.cuisines, ' ')
  LEFT JOIN dt ON trim(r.listed_in_type, ' ') = trim(dt.listed_in_type, ' ')
  WHERE r.name IS NOT NULL)
SELECT name, url, phone, dishes_liked, cuisines, listed_in_type, cost_for_two, rating, votes FROM first, range(17)
UNION ALL SELECT * FROM second
