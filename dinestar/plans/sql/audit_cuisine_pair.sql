-- Raw pairs NOT IN the stored pairs as row values: no stored pair where each column is equal or NULL on a side.
SELECT DISTINCT dish_liked, cuisines FROM listings_raw r
WHERE NOT EXISTS (
  SELECT 1 FROM known_cuisine_pairs s
  WHERE (r.dish_liked IS NULL OR s.dishes_liked IS NULL OR r.dish_liked = s.dishes_liked)
    AND (r.cuisines IS NULL OR s.cuisines IS NULL OR r.cuisines = s.cuisines))
