-- Stored restaurants sharing a normalised name and url under several keys.
SELECT trim(lower(name), ' ') AS name_key, trim(lower(url), ' ') AS url_key, CAST(count(*) AS BIGINT) AS members,
       list_sort(list(restaurant_id)) AS ids
FROM known_restaurants
WHERE name IS NOT NULL AND url IS NOT NULL
GROUP BY trim(lower(name), ' '), trim(lower(url), ' ')
HAVING count(*) >= 2
