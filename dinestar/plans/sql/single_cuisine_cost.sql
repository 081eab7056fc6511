-- Mean cost of listings serving only North Indian or only South Indian food.
WITH costs AS (
  SELECT cuisines,
         CASE WHEN regexp_full_match(approx_cost, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
              THEN TRY_CAST(trim(approx_cost, ' ') AS DECIMAL(38,0)) END AS cost
  FROM listings_raw
  WHERE trim(lower(cuisines), ' ') IN ('north indian', 'south indian')
)
SELECT cuisines,
       CASE WHEN count(cost) > 0 THEN
         CAST(CAST(sign(sum(cost)) * ((200 * CAST(abs(sum(cost)) AS HUGEINT) + count(cost)) // (2 * count(cost))) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(38,2))
       END AS avg_cost_for_two
FROM costs
GROUP BY cuisines
