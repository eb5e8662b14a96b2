-- Each SKU's rating, recomputed from all dated reviews up to each month in which it was reviewed.
WITH dated AS (
    SELECT sku, category_id, rating, date_trunc('month', review_date)::DATE AS month_start
    FROM export_raw_reviews
    WHERE review_date IS NOT NULL
), cells AS (
    SELECT m.sku, m.month_start, d.category_id, count(*) AS n, sum(d.rating) AS stars,
        count(*) FILTER (d.month_start = m.month_start) AS fresh
    FROM (SELECT DISTINCT sku, month_start FROM dated) m
    JOIN dated d ON d.sku = m.sku AND d.month_start <= m.month_start
    GROUP BY ALL
), skus AS (
    SELECT sku, month_start, sum(fresh)::BIGINT AS new_reviews, sum(n)::BIGINT AS reviews_count,
        any_value(category_id ORDER BY n DESC, category_id) AS category_id, sum(stars) / sum(n) AS rating_raw
    FROM cells
    GROUP BY sku, month_start
)
SELECT *, (rating_raw * reviews_count + 20 * (
    SELECT avg(d.rating) FROM dated d
    WHERE d.month_start <= s.month_start AND (s.category_id IS NULL OR d.category_id = s.category_id)
)) / (reviews_count + 20) AS rating_smoothed
FROM skus s
