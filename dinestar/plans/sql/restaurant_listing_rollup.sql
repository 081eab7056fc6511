-- Per restaurant (url key): rows, distinct types, cities and names, best rating and votes.
SELECT trim(lower(url), ' ') AS url_key, CAST(count(*) AS BIGINT) AS listing_rows,
  CAST(count(DISTINCT trim(lower(listed_in_type), ' ')) AS BIGINT) AS types,
  CAST(count(DISTINCT listed_in_city) AS BIGINT) AS cities,
  CAST(count(DISTINCT name) AS BIGINT) AS names,
  max(CASE WHEN regexp_full_match(split_part(rate, '/', 1), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
           THEN TRY_CAST(trim(split_part(rate, '/', 1), ' ') AS DOUBLE) END) AS best_rating,
  max(CASE WHEN regexp_full_match(votes, '^[0-9]+$') THEN TRY_CAST(votes AS BIGINT) END) AS max_votes
FROM listings_raw
GROUP BY trim(lower(url), ' ')
