-- Raw (name, url) pairs with no stored restaurant of equal normalised name and url.
SELECT DISTINCT name, url FROM listings_raw r
WHERE NOT EXISTS (
  SELECT 1 FROM known_restaurants s
  WHERE trim(lower(r.name), ' ') = trim(lower(s.name), ' ') AND trim(lower(r.url), ' ') = trim(lower(s.url), ' '))
