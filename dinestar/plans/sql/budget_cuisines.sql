-- Mean cost per trimmed cuisine token, commas removed from costs.
WITH tokens AS (
  SELECT trim(unnest(string_split(cuisines, ',')), ' ') AS cuisine,
         CASE WHEN regexp_full_match(replace(approx_cost, ',', ''), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
              THEN TRY_CAST(trim(replace(approx_cost, ',', ''), ' ') AS DECIMAL(38,0)) END AS cost
  FROM listings_raw
  WHERE approx_cost IS NOT NULL
)
SELECT cuisine,
       CASE WHEN count(cost) > 0 THEN
         CAST(CAST(sign(sum(cost)) * ((200 * CAST(abs(sum(cost)) AS HUGEINT) + count(cost)) // (2 * count(cost))) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(38,2))
       END AS avg_cost
FROM tokens
GROUP BY cuisine
