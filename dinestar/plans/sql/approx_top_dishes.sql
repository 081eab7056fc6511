-- The twenty most liked dishes, counted once per row, ties by dish.
WITH rows AS (SELECT row_number() OVER () AS rid, dish_liked FROM listings_raw WHERE dish_liked IS NOT NULL),
dishes AS (
  SELECT DISTINCT rid, d FROM (SELECT rid, trim(lower(unnest(string_split(dish_liked, ','))), ' ') AS d FROM rows)
  WHERE d <> ''
)
SELECT d AS dish, CAST(count(*) AS DOUBLE) AS approx_listings FROM dishes
GROUP BY d ORDER BY approx_listings DESC, dish ASC LIMIT 20
