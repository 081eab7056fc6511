-- Per raw column: rows, NULLs, blanks, distinct values, longest value.
SELECT 'url' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(url) AS BIGINT) AS nulls,
  CAST(count(CASE WHEN trim(url, ' ') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(DISTINCT url) AS BIGINT) AS distinct_values,
  CAST(max(length(url)) AS BIGINT) AS max_length FROM listings_raw
UNION ALL
SELECT 'address' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(address) AS BIGINT) AS nulls,
  CAST(count(CASE WHEN trim(address, ' ') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(DISTINCT address) AS BIGINT) AS distinct_values,
  CAST(max(length(address)) AS BIGINT) AS max_length FROM listings_raw
UNION ALL
SELECT 'name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(name) AS BIGINT) AS nulls,
  CAST(count(CASE WHEN trim(name, ' ') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(DISTINCT name) AS BIGINT) AS distinct_values,
  CAST(max(length(name)) AS BIGINT) AS max_length FROM listings_raw
UNION ALL
SELECT 'online_order' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(online_order) AS BIGINT) AS nulls,
  CAST(count(CASE WHEN trim(online_order, ' ') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(DISTINCT online_order) AS BIGINT) AS distinct_values,
  CAST(max(length(online_order)) AS BIGINT) AS max_length FROM listings_raw
UNION ALL
SELECT 'book_table' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(book_table) AS BIGINT) AS nulls,
  CAST(count(CASE WHEN trim(book_table, ' ') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(DISTINCT book_table) AS BIGINT) AS distinct_values,
  CAST(max(length(book_table)) AS BIGINT) AS max_length FROM listings_raw
UNION ALL
SELECT 'rate' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(rate) AS BIGINT) AS nulls,
  CAST(count(CASE WHEN trim(rate, ' ') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(DISTINCT rate) AS BIGINT) AS distinct_values,
  CAST(max(length(rate)) AS BIGINT) AS max_length FROM listings_raw
UNION ALL
SELECT 'votes' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(votes) AS BIGINT) AS nulls,
  CAST(count(CASE WHEN trim(votes, ' ') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(DISTINCT votes) AS BIGINT) AS distinct_values,
  CAST(max(length(votes)) AS BIGINT) AS max_length FROM listings_raw
UNION ALL
SELECT 'phone' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(phone) AS BIGINT) AS nulls,
  CAST(count(CASE WHEN trim(phone, ' ') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(DISTINCT phone) AS BIGINT) AS distinct_values,
  CAST(max(length(phone)) AS BIGINT) AS max_length FROM listings_raw
UNION ALL
SELECT 'location' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(location) AS BIGINT) AS nulls,
  CAST(count(CASE WHEN trim(location, ' ') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(DISTINCT location) AS BIGINT) AS distinct_values,
  CAST(max(length(location)) AS BIGINT) AS max_length FROM listings_raw
UNION ALL
SELECT 'rest_type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(rest_type) AS BIGINT) AS nulls,
  CAST(count(CASE WHEN trim(rest_type, ' ') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(DISTINCT rest_type) AS BIGINT) AS distinct_values,
  CAST(max(length(rest_type)) AS BIGINT) AS max_length FROM listings_raw
UNION ALL
SELECT 'dish_liked' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(dish_liked) AS BIGINT) AS nulls,
  CAST(count(CASE WHEN trim(dish_liked, ' ') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(DISTINCT dish_liked) AS BIGINT) AS distinct_values,
  CAST(max(length(dish_liked)) AS BIGINT) AS max_length FROM listings_raw
UNION ALL
SELECT 'cuisines' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(cuisines) AS BIGINT) AS nulls,
  CAST(count(CASE WHEN trim(cuisines, ' ') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(DISTINCT cuisines) AS BIGINT) AS distinct_values,
  CAST(max(length(cuisines)) AS BIGINT) AS max_length FROM listings_raw
UNION ALL
SELECT 'approx_cost' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(approx_cost) AS BIGINT) AS nulls,
  CAST(count(CASE WHEN trim(approx_cost, ' ') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(DISTINCT approx_cost) AS BIGINT) AS distinct_values,
  CAST(max(length(approx_cost)) AS BIGINT) AS max_length FROM listings_raw
UNION ALL
SELECT 'reviews_list' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(reviews_list) AS BIGINT) AS nulls,
  CAST(count(CASE WHEN trim(reviews_list, ' ') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(DISTINCT reviews_list) AS BIGINT) AS distinct_values,
  CAST(max(length(reviews_list)) AS BIGINT) AS max_length FROM listings_raw
UNION ALL
SELECT 'menu_item' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(menu_item) AS BIGINT) AS nulls,
  CAST(count(CASE WHEN trim(menu_item, ' ') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(DISTINCT menu_item) AS BIGINT) AS distinct_values,
  CAST(max(length(menu_item)) AS BIGINT) AS max_length FROM listings_raw
UNION ALL
SELECT 'listed_in_type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(listed_in_type) AS BIGINT) AS nulls,
  CAST(count(CASE WHEN trim(listed_in_type, ' ') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(DISTINCT listed_in_type) AS BIGINT) AS distinct_values,
  CAST(max(length(listed_in_type)) AS BIGINT) AS max_length FROM listings_raw
UNION ALL
SELECT 'listed_in_city' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(listed_in_city) AS BIGINT) AS nulls,
  CAST(count(CASE WHEN trim(listed_in_city, ' ') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(DISTINCT listed_in_city) AS BIGINT) AS distinct_values,
  CAST(max(length(listed_in_city)) AS BIGINT) AS max_length FROM listings_raw
