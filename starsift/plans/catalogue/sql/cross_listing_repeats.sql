-- The SKUs with reviews that appear under several listings.
WITH marked AS (
    SELECT sku, rating, review_date IS NOT NULL AND count(DISTINCT product_id) OVER same > 1 AS shared,
        row_number() OVER same = 1 AS is_first
    FROM export_raw_reviews
    WINDOW same AS (PARTITION BY sku, review_date, rating, left(text, 80))
)
SELECT sku, count(*) AS reviews_count, count(*) FILTER (shared AND is_first) AS shared_groups,
    count(*) FILTER (shared AND NOT is_first) AS extra_reviews, avg(rating) AS rating_raw,
    avg(rating) FILTER (is_first OR NOT shared) AS rating_once
FROM marked
GROUP BY sku
HAVING shared_groups > 0
