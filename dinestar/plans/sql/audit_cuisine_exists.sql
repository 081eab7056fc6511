-- Raw pairs with no trimmed stored match.
SELECT DISTINCT dish_liked, cuisines FROM listings_raw r
WHERE NOT EXISTS (
  SELECT 1 FROM known_cuisine_pairs s
  WHERE trim(r.dish_liked, ' ') = trim(s.dishes_liked, ' ') AND trim(r.cuisines, ' ') = trim(s.cuisines, ' '))
