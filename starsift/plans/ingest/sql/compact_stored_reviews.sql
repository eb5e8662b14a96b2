-- The earliest of each group of same reviews.
SELECT id, product_id, rating, review_date, text, pros, cons, created_at, count(*) OVER same AS copies
FROM reviews
WINDOW same AS (PARTITION BY product_id, review_date, rating, left(coalesce(text, ''), 80))
QUALIFY row_number() OVER (same ORDER BY created_at, id) = 1
