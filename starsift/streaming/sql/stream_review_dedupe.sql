-- The reviews that a batch append inserts, counted by duplicate key.
SELECT product_id, review_date, rating, left(coalesce(text, ''), 80) AS text_start, count(*) AS added
FROM review_append
JOIN shape_feed_reviews USING (feed_id)
WHERE outcome = 'inserted'
GROUP BY ALL
