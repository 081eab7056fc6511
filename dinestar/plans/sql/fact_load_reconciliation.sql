-- Raw listings by the outcome of their four lookups, and the facts that inner and left loads make of them.
WITH matches AS (
  SELECT r.name, r.url, r.phone, r.dish_liked, r.cuisines, r.listed_in_type,
    (SELECT count(*) FROM known_restaurants k WHERE trim(lower(r.name), ' ') = trim(lower(k.name), ' ') AND trim(lower(r.url), ' ') = trim(lower(k.url), ' ')) AS nr,
    (SELECT count(*) FROM known_phones k WHERE trim(r.phone, ' ') = trim(k.phone, ' ')) AS np,
    (SELECT count(*) FROM known_cuisine_pairs k WHERE trim(r.dish_liked, ' ') = trim(k.dishes_liked, ' ') AND trim(r.cuisines, ' ') = trim(k.cuisines, ' ')) AS nc,
    (SELECT count(*) FROM known_types k WHERE trim(r.listed_in_type, ' ') = trim(k.listed_in_type, ' ')) AS nt
  FROM listings_raw r
)
SELECT CASE WHEN name IS NULL OR url IS NULL THEN 'missing' WHEN nr > 0 THEN 'matched' ELSE 'unmatched' END AS restaurant,
       CASE WHEN phone IS NULL THEN 'missing' WHEN np > 0 THEN 'matched' ELSE 'unmatched' END AS phone,
       CASE WHEN dish_liked IS NULL OR cuisines IS NULL THEN 'missing' WHEN nc > 0 THEN 'matched' ELSE 'unmatched' END AS cuisine,
       CASE WHEN listed_in_type IS NULL THEN 'missing' WHEN nt > 0 THEN 'matched' ELSE 'unmatched' END AS type,
       CAST(count(*) AS BIGINT) AS listings, CAST(sum(nr * np * nc * nt) AS BIGINT) AS inner_facts,
       CAST(sum(CASE WHEN name IS NULL THEN 0 ELSE greatest(nr, 1) * greatest(np, 1) * greatest(nc, 1) * greatest(nt, 1) END) AS BIGINT) AS left_facts
FROM matches
GROUP BY ALL
