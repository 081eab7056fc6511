-- Exact mean of plainly numeric costs per listing type, rounded half away from zero.
WITH costs AS (
  SELECT listed_in_type AS restaurant_type,
         CASE WHEN regexp_full_match(approx_cost, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
              THEN TRY_CAST(trim(approx_cost, ' ') AS DECIMAL(38,0)) END AS cost
  FROM listings_raw
)
SELECT restaurant_type,
       CAST(CAST(sign(sum(cost)) * ((200 * CAST(abs(sum(cost)) AS HUGEINT) + count(cost)) // (2 * count(cost))) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(38,2)) AS avg_cost_for_two
FROM costs
WHERE cost IS NOT NULL
GROUP BY restaurant_type
