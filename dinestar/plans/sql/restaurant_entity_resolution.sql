-- Url keys grouped by shared phone numbers (digits only, at least 8), followed transitively; each component is
-- labelled by its smallest url key.
WITH RECURSIVE keyed AS (
  SELECT trim(lower(url), ' ') AS url_key, phone FROM listings_raw
), parts AS (
  SELECT url_key, regexp_replace(unnest(string_split_regex(phone, '[\r\n]')), '[^0-9]', '', 'g') AS number
  FROM keyed WHERE phone IS NOT NULL
), edges AS (
  SELECT DISTINCT url_key, number FROM parts WHERE length(number) >= 8
), urls AS (
  SELECT DISTINCT url_key FROM keyed
), reach(url_key, label) AS (
  SELECT url_key, url_key FROM urls
  UNION
  SELECT e2.url_key, r.label
  FROM reach r JOIN edges e1 ON r.url_key = e1.url_key JOIN edges e2 ON e1.number = e2.number
), components AS (
  SELECT url_key, min(label) AS cluster_key FROM reach GROUP BY url_key
)
SELECT url_key, cluster_key, CAST(count(*) OVER (PARTITION BY cluster_key) AS BIGINT) AS cluster_size
FROM components
