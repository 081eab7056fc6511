-- Listings naming each unordered pair of different cuisines.
WITH rows AS (
  SELECT row_number() OVER () AS rid, cuisines FROM listings_raw WHERE cuisines IS NOT NULL
), tokens AS (
  SELECT DISTINCT rid, c FROM (
    SELECT rid, trim(lower(unnest(string_split(cuisines, ','))), ' ') AS c FROM rows)
  WHERE c <> ''
)
SELECT a.c AS cuisine_a, b.c AS cuisine_b, CAST(count(*) AS BIGINT) AS listings
FROM tokens a JOIN tokens b ON a.rid = b.rid AND a.c < b.c
GROUP BY a.c, b.c
