WITH rows AS (
  SELECT list_distinct(list_filter([trim(lower(t), ' ') FOR t IN string_split(cuisines, ',')], lambda t: t <> '')) AS tokens,
         CASE WHEN regexp_full_match(split_part(rate, '/', 1), ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              THEN trim(split_part(rate, '/', 1), ' ')::DOUBLE END AS rating,
         CASE WHEN regexp_full_match(votes, '[0-9]+') THEN votes::BIGINT END AS n
  FROM listings_raw),
tokens AS (SELECT unnest(tokens) AS cuisine, rating, n FROM rows),
sums AS (
  SELECT cuisine, count(*) FILTER (rating IS NOT NULL AND n IS NOT NULL) AS listings,
         coalesce(sum(n) FILTER (rating IS NOT NULL), 0)::BIGINT AS total_votes,
         sum(rating * n) AS weighted
  FROM tokens GROUP BY cuisine)
SELECT cuisine, listings, total_votes, CASE WHEN total_votes > 0 THEN weighted / total_votes END AS weighted_rating
FROM sums
