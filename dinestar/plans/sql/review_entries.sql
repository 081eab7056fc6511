-- One row per review of each well-formed review list: position, stars and text (leading spaces,
-- line breaks and literal backslash-n pairs removed).
WITH lists AS (
  SELECT url, regexp_extract_all(reviews_list, '\((?:''Rated ([0-9]+(?:\.[0-9]+)?)''|"Rated ([0-9]+(?:\.[0-9]+)?)"), (?:''RATED([^'']*)''|"RATED([^"]*)")\)', 0) AS items
  FROM listings_raw
  WHERE regexp_full_match(reviews_list, '^\[(?:\((?:''Rated ([0-9]+(?:\.[0-9]+)?)''|"Rated ([0-9]+(?:\.[0-9]+)?)"), (?:''RATED([^'']*)''|"RATED([^"]*)")\)(?:, \((?:''Rated ([0-9]+(?:\.[0-9]+)?)''|"Rated ([0-9]+(?:\.[0-9]+)?)"), (?:''RATED([^'']*)''|"RATED([^"]*)")\))*)?\]$')
), items AS (
  SELECT url, unnest(items) AS item, generate_subscripts(items, 1) AS review_no FROM lists
)
SELECT url, CAST(review_no AS BIGINT) AS review_no,
       CAST(coalesce(nullif(regexp_extract(item, '\((?:''Rated ([0-9]+(?:\.[0-9]+)?)''|"Rated ([0-9]+(?:\.[0-9]+)?)"), (?:''RATED([^'']*)''|"RATED([^"]*)")\)', 1), ''), nullif(regexp_extract(item, '\((?:''Rated ([0-9]+(?:\.[0-9]+)?)''|"Rated ([0-9]+(?:\.[0-9]+)?)"), (?:''RATED([^'']*)''|"RATED([^"]*)")\)', 2), '')) AS DOUBLE) AS stars,
       regexp_replace(CASE WHEN regexp_matches(item, '^\((?:''[^'']*''|"[^"]*"), ''')
                           THEN regexp_extract(item, '\((?:''Rated ([0-9]+(?:\.[0-9]+)?)''|"Rated ([0-9]+(?:\.[0-9]+)?)"), (?:''RATED([^'']*)''|"RATED([^"]*)")\)', 3) ELSE regexp_extract(item, '\((?:''Rated ([0-9]+(?:\.[0-9]+)?)''|"Rated ([0-9]+(?:\.[0-9]+)?)"), (?:''RATED([^'']*)''|"RATED([^"]*)")\)', 4) END,
                      '^(?: |\r|\n|\\n)+', '') AS text
FROM items
