-- Per city and cuisine: mentions and mean cost (commas removed).
WITH tokens AS (
  SELECT city, trim(lower(tok), ' ') AS cuisine, cost FROM (
    SELECT listed_in_city AS city, unnest(string_split(cuisines, ',')) AS tok,
           CASE WHEN regexp_full_match(replace(approx_cost, ',', ''), '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
                THEN TRY_CAST(trim(replace(approx_cost, ',', ''), ' ') AS DECIMAL(38,0)) END AS cost
    FROM listings_raw
    WHERE cuisines IS NOT NULL AND listed_in_city IS NOT NULL)
)
SELECT city, cuisine, CAST(count(*) AS BIGINT) AS listings,
       CASE WHEN count(cost) > 0 THEN
         CAST(CAST(sign(sum(cost)) * ((200 * CAST(abs(sum(cost)) AS HUGEINT) + count(cost)) // (2 * count(cost))) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(38,2))
       END AS avg_cost
FROM tokens
WHERE cuisine <> ''
GROUP BY city, cuisine
