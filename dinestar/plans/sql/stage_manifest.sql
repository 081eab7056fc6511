-- Staged files under 'stage/listings/': current version's arrival and size, and number of versions.
SELECT path, max(modified_at) AS modified_at, arg_max(size_bytes, modified_at) AS size_bytes,
       CAST(count(DISTINCT modified_at) AS BIGINT) AS versions
FROM listing_drops
WHERE starts_with(path, 'stage/listings/')
GROUP BY path
