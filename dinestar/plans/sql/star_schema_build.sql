-- Star schema built from the raw listings: dimension keys dense in attribute order (NULL first), inner-joined
-- facts numbered in order of keys and measures (NULL first); rows tied on both are identical.
WITH dr AS (
  SELECT row_number() OVER (ORDER BY name NULLS FIRST, address NULLS FIRST, online_order NULLS FIRST,
                                     book_table NULLS FIRST, url NULLS FIRST) AS restaurant_id, *
  FROM (SELECT DISTINCT name, address, online_order, book_table, url FROM listings_raw)
), dp AS (
  SELECT row_number() OVER (ORDER BY phone NULLS FIRST) AS location_id, phone
  FROM (SELECT DISTINCT phone FROM listings_raw)
), dc AS (
  SELECT row_number() OVER (ORDER BY dishes_liked NULLS FIRST, cuisines NULLS FIRST) AS cuisine_id, *
  FROM (SELECT DISTINCT dish_liked AS dishes_liked, cuisines FROM listings_raw)
), dt AS (
  SELECT row_number() OVER (ORDER BY listed_in_type NULLS FIRST) AS type_id, listed_in_type
  FROM (SELECT DISTINCT listed_in_type FROM listings_raw)
), facts AS (
  SELECT CAST(dr.restaurant_id AS BIGINT) AS restaurant_id, CAST(dp.location_id AS BIGINT) AS location_id,
         CAST(dc.cuisine_id AS BIGINT) AS cuisine_id, CAST(dt.type_id AS BIGINT) AS type_id,
         dr.name, dr.address, dr.online_order, dr.book_table, dr.url, dp.phone, dc.dishes_liked, dc.cuisines,
         dt.listed_in_type,
         TRY_CAST(CASE WHEN regexp_full_match(r.approx_cost, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(r.approx_cost, ' ') AS DECIMAL(38,0)) END AS BIGINT) AS cost_for_two,
         CAST(CASE WHEN regexp_full_match(split_part(r.rate, '/', 1), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(split_part(r.rate, '/', 1), ' ') AS DECIMAL(38,0)) END AS DOUBLE) AS rating,
         TRY_CAST(CASE WHEN regexp_full_match(r.votes, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(r.votes, ' ') AS DECIMAL(38,0)) END AS BIGINT) AS votes
  FROM listings_raw r
  JOIN dr ON trim(lower(r.name), ' ') = trim(lower(dr.name), ' ') AND trim(lower(r.url), ' ') = trim(lower(dr.url), ' ')
  JOIN dp ON trim(r.phone, ' ') = trim(dp.phone, ' ')
  JOIN dc ON trim(r.dish_liked, ' ') = trim(dc.dishes_liked, ' ') AND trim(r.cuisines, ' ') = trim(dc.cuisines, ' ')
  JOIN dt ON trim(r.listed_in_type, ' ') = trim(dt.listed_in_type, ' ')
)
SELECT CAST(row_number() OVER (ORDER BY restaurant_id NULLS FIRST, location_id NULLS FIRST, cuisine_id NULLS FIRST,
                                        type_id NULLS FIRST, cost_for_two NULLS FIRST, rating NULLS FIRST,
                                        votes NULLS FIRST) AS BIGINT) AS fact_id,
       restaurant_id, location_id, cuisine_id, type_id, name, address, online_order, book_table, url, phone,
       dishes_liked, cuisines, listed_in_type, cost_for_two, rating, votes
FROM facts
