-- The seven-day windows in which at least five, and at least half, of a product's ratings are low.
WITH windows AS (
    SELECT product_id, rating, review_date - unnest(range(7))::INT AS window_start
    FROM reviews
    WHERE rating IS NOT NULL AND review_date IS NOT NULL
)
SELECT product_id, window_start, count(*) AS rated, count(*) FILTER (rating <= 2) AS low,
    low / rated AS low_share
FROM windows
GROUP BY product_id, window_start
HAVING low >= 5 AND 2 * low >= rated
