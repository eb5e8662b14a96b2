-- What an append does with each feed review.
WITH keyed AS (
    SELECT f.feed_id, p.id AS product_id, f.review_date, f.rating, left(coalesce(f.text, ''), 80) AS start,
        (SELECT min(fetched_at) FROM review_feed WHERE review_feed.feed_id = f.feed_id) AS fetched_at
    FROM shape_feed_reviews f
    LEFT JOIN products p ON p.url = f.product_url
)
SELECT feed_id, product_id,
    CASE WHEN product_id IS NULL THEN 'unknown_product'
        WHEN review_date IS NULL OR rating IS NULL THEN 'inserted'
        WHEN EXISTS (
            SELECT 1 FROM reviews r
            WHERE r.product_id = k.product_id AND r.review_date = k.review_date AND r.rating = k.rating
                AND left(coalesce(r.text, ''), 80) = k.start
        ) THEN 'stored_duplicate'
        WHEN row_number() OVER same > 1 THEN 'batch_duplicate'
        ELSE 'inserted' END AS outcome
FROM keyed k
WINDOW same AS (PARTITION BY product_id, review_date, rating, start ORDER BY fetched_at, feed_id)
