-- Normalised cuisine tokens paired with each listing's city.
SELECT trim(lower(tok), ' ') AS cuisine, city
FROM (
  SELECT unnest(string_split(cuisines, ',')) AS tok, listed_in_city AS city
  FROM listings_raw
  WHERE cuisines IS NOT NULL AND listed_in_city IS NOT NULL
)
