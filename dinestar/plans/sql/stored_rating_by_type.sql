-- Stored facts per listing type.
SELECT t.type_id, t.listed_in_type, CAST(count(*) AS BIGINT) AS facts, CAST(count(f.rating) AS BIGINT) AS rated,
       avg(f.rating) AS avg_rating, CAST(sum(f.votes) AS BIGINT) AS total_votes
FROM known_facts f JOIN known_types t ON f.type_id = t.type_id
GROUP BY t.type_id, t.listed_in_type
