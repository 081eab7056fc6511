-- Rating, cost for two and votes read from their text.
SELECT url, rate, approx_cost, votes AS votes_text,
  CAST(CASE WHEN regexp_full_match(split_part(rate, '/', 1), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
            THEN TRY_CAST(trim(split_part(rate, '/', 1), ' ') AS DECIMAL(38,0)) END AS DOUBLE) AS rating,
  TRY_CAST(CASE WHEN regexp_full_match(approx_cost, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
            THEN TRY_CAST(trim(approx_cost, ' ') AS DECIMAL(38,0)) END AS BIGINT) AS cost_for_two,
  TRY_CAST(CASE WHEN regexp_full_match(votes, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
            THEN TRY_CAST(trim(votes, ' ') AS DECIMAL(38,0)) END AS BIGINT) AS votes
FROM listings_raw
