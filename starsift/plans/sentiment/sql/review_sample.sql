-- The 10,000 exported reviews with the smallest draw.
SELECT review_id, sku, rating, text
FROM export_raw_reviews
ORDER BY md5('42:' || review_id), review_id
LIMIT 10000
