-- Raw phones whose trimmed form is NOT IN the trimmed stored phones.
SELECT DISTINCT phone FROM listings_raw
WHERE trim(phone, ' ') NOT IN (SELECT trim(phone, ' ') FROM known_phones)
