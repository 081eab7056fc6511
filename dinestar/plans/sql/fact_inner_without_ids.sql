-- Inner lookups of raw rows in the stored dimensions (fact ids left out).
SELECT kr.restaurant_id, kp.location_id, kc.cuisine_id, kt.type_id,
  TRY_CAST(CASE WHEN regexp_full_match(r.approx_cost, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(r.approx_cost, ' ') AS DECIMAL(38,0)) END AS BIGINT) AS cost_for_two,
  CAST(CASE WHEN regexp_full_match(split_part(r.rate, '/', 1), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(split_part(r.rate, '/', 1), ' ') AS DECIMAL(38,0)) END AS DOUBLE) AS rating,
  TRY_CAST(CASE WHEN regexp_full_match(r.votes, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN TRY_CAST(trim(r.votes, ' ') AS DECIMAL(38,0)) END AS BIGINT) AS votes
FROM listings_raw r JOIN known_restaurants kr ON trim(lower(r.name), ' ') = trim(lower(kr.name), ' ') AND trim(lower(r.url), ' ') = trim(lower(kr.url), ' ')
  JOIN known_phones kp ON trim(r.phone, ' ') = trim(kp.phone, ' ')
  JOIN known_cuisine_pairs kc ON trim(r.dish_liked, ' ') = trim(kc.dishes_liked, ' ') AND trim(r.cuisines, ' ') = trim(kc.cuisines, ' ')
  JOIN known_types kt ON trim(r.listed_in_type, ' ') = trim(kt.listed_in_type, ' ')
