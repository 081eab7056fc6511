-- Three best-rated restaurants (by url key) per city.
WITH per AS (
  SELECT listed_in_city AS city, trim(lower(url), ' ') AS url_key,
    max(CASE WHEN regexp_full_match(split_part(rate, '/', 1), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
             THEN TRY_CAST(trim(split_part(rate, '/', 1), ' ') AS DOUBLE) END) AS rating,
    max(CASE WHEN regexp_full_match(votes, '^[0-9]+$') THEN TRY_CAST(votes AS BIGINT) END) AS votes
  FROM listings_raw
  WHERE listed_in_city IS NOT NULL
  GROUP BY listed_in_city, trim(lower(url), ' ')
), ranked AS (
  SELECT city, url_key, rating, votes,
         row_number() OVER (PARTITION BY city ORDER BY rating DESC, votes DESC NULLS LAST, url_key ASC) AS rank
  FROM per WHERE rating IS NOT NULL
)
SELECT city, CAST(rank AS BIGINT) AS rank, url_key, rating, votes FROM ranked WHERE rank <= 3
