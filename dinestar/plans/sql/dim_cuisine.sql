-- Distinct cuisine pairs keyed 1..n in ascending (dishes_liked, cuisines), NULL first.
SELECT CAST(row_number() OVER (ORDER BY dish_liked ASC NULLS FIRST, cuisines ASC NULLS FIRST) AS BIGINT) AS cuisine_id,
       dish_liked AS dishes_liked, cuisines
FROM (SELECT DISTINCT dish_liked, cuisines FROM listings_raw)
