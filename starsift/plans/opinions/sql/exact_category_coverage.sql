-- The true numbers of distinct SKUs and texts per category, by month and to date.
WITH dated AS (
    SELECT category_id, date_trunc('month', review_date)::DATE AS month_start, sku, text
    FROM export_raw_reviews
    WHERE category_id IS NOT NULL AND review_date IS NOT NULL
)
SELECT DISTINCT category_id, month_start, count(*) OVER in_month AS reviews_count,
    count(DISTINCT sku) OVER in_month AS skus, count(DISTINCT text) OVER in_month AS texts,
    count(DISTINCT sku) OVER to_date AS skus_to_date, count(DISTINCT text) OVER to_date AS texts_to_date
FROM dated
WINDOW in_month AS (PARTITION BY category_id, month_start),
    to_date AS (PARTITION BY category_id ORDER BY month_start)
