-- Ten best-rated stored facts with restaurant name and address.
SELECT r.name, r.address, f.rating, f.votes
FROM known_facts f JOIN known_restaurants r ON f.restaurant_id = r.restaurant_id
WHERE f.rating IS NOT NULL
ORDER BY f.rating DESC, f.votes DESC NULLS FIRST, r.name ASC NULLS LAST, r.address ASC NULLS LAST
LIMIT 10
