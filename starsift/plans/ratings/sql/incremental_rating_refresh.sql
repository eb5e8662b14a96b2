-- Each SKU's rating before and after the review feed is appended.
SELECT sku, v.n - coalesce(b.reviews_count, 0) AS added, v.n AS reviews_count,
    v.top_category_id AS category_id, b.rating_smoothed AS rating_before, v.rating_smoothed
FROM variant_ratings v
LEFT JOIN sku_smoothed_ratings b USING (sku)
WHERE v.variant = 'appended'
