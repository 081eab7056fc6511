-- Raw rows occurring more than once (NULL equal to NULL), with their copies.
SELECT url, name, listed_in_type, listed_in_city, CAST(count(*) AS BIGINT) AS copies
FROM listings_raw
GROUP BY url, address, name, online_order, book_table, rate, votes, phone, location, rest_type, dish_liked,
         cuisines, approx_cost, reviews_list, menu_item, listed_in_type, listed_in_city
HAVING count(*) > 1
