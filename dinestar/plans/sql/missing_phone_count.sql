-- Service-offering listings without a usable phone.
SELECT CAST(count(*) AS BIGINT) AS delivery_with_missing_phone
FROM listings_raw
WHERE (lower(online_order) = 'yes' OR lower(book_table) = 'yes')
  AND (phone IS NULL OR trim(phone, ' ') = '' OR phone ILIKE '%not%available%')
