-- Per restaurant (url key) and column: the most frequent value, of equally frequent ones the smallest; conflicts counts
-- the columns with two or more different values.
WITH cells AS (
  SELECT trim(lower(url), ' ') AS url_key,
    unnest(['name', 'address', 'online_order', 'book_table', 'rate', 'votes', 'phone', 'location', 'rest_type',
            'dish_liked', 'cuisines', 'approx_cost']) AS field,
    trim(unnest([name, address, online_order, book_table, rate, votes, phone, location, rest_type,
                 dish_liked, cuisines, approx_cost]), ' ') AS value
  FROM listings_raw WHERE url IS NOT NULL
), counted AS (
  SELECT url_key, field, value, count(*) AS n FROM cells
  WHERE value <> '' AND NOT (field = 'phone' AND value ILIKE '%not%available%')
  GROUP BY url_key, field, value
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url_key, field ORDER BY n DESC, value) AS place,
    count(*) OVER (PARTITION BY url_key, field) AS candidates
  FROM counted
), winners AS (
  SELECT * FROM ranked WHERE place = 1
)
SELECT url_key,
  max(value) FILTER (field = 'name') AS name, max(value) FILTER (field = 'address') AS address,
  max(value) FILTER (field = 'online_order') AS online_order, max(value) FILTER (field = 'book_table') AS book_table,
  max(value) FILTER (field = 'rate') AS rate, max(value) FILTER (field = 'votes') AS votes,
  max(value) FILTER (field = 'phone') AS phone, max(value) FILTER (field = 'location') AS location,
  max(value) FILTER (field = 'rest_type') AS rest_type, max(value) FILTER (field = 'dish_liked') AS dish_liked,
  max(value) FILTER (field = 'cuisines') AS cuisines, max(value) FILTER (field = 'approx_cost') AS approx_cost,
  count(*) FILTER (candidates > 1) AS conflicts
FROM (SELECT DISTINCT url_key FROM cells) LEFT JOIN winners USING (url_key)
GROUP BY url_key
