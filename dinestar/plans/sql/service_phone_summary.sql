-- Service-offering listings and those among them missing a phone.
SELECT CAST(count(*) AS BIGINT) AS total_delivery_restaurants,
       CAST(coalesce(sum(CASE WHEN phone IS NULL OR trim(phone, ' ') = '' OR phone ILIKE '%not%available%' THEN 1 ELSE 0 END), 0) AS BIGINT) AS missing_phone_count
FROM listings_raw
WHERE lower(online_order) = 'yes' OR lower(book_table) = 'yes'
