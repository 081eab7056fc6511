-- Five dishes with the largest difference between delivery and buffet shares of listings.
WITH typed AS (
  SELECT row_number() OVER () AS rid, trim(lower(listed_in_type), ' ') AS kind, dish_liked
  FROM listings_raw WHERE trim(lower(listed_in_type), ' ') IN ('buffet', 'delivery') AND dish_liked IS NOT NULL
), totals AS (
  SELECT count(*) FILTER (WHERE kind = 'buffet') AS b, count(*) FILTER (WHERE kind = 'delivery') AS d FROM typed
), dishes AS (
  SELECT DISTINCT rid, kind, dish FROM (
    SELECT rid, kind, trim(lower(unnest(string_split(dish_liked, ','))), ' ') AS dish FROM typed)
  WHERE dish <> ''
), counts AS (
  SELECT dish, count(*) FILTER (WHERE kind = 'buffet') AS buffet_listings,
         count(*) FILTER (WHERE kind = 'delivery') AS delivery_listings
  FROM dishes GROUP BY dish
), shifts AS (
  SELECT dish, CAST(buffet_listings AS BIGINT) AS buffet_listings, CAST(delivery_listings AS BIGINT) AS delivery_listings,
         (CASE WHEN totals.d > 0 THEN delivery_listings / totals.d ELSE 0.0 END)
         - (CASE WHEN totals.b > 0 THEN buffet_listings / totals.b ELSE 0.0 END) AS shift
  FROM counts, totals
)
SELECT CAST(row_number() OVER (ORDER BY abs(shift) DESC, dish ASC) AS BIGINT) AS rank, dish, buffet_listings,
       delivery_listings, shift
FROM shifts ORDER BY abs(shift) DESC, dish ASC LIMIT 5
