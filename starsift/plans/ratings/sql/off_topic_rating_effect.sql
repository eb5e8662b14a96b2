-- Each SKU's rating with and without its off-topic reviews.
SELECT s.sku, s.reviews_count, count(*) FILTER (NOT relevant) AS off_topic,
    avg(r.rating) FILTER (NOT relevant) AS off_topic_mean, s.rating_smoothed,
    v.rating_smoothed AS rating_on_topic
FROM sku_smoothed_ratings s
JOIN export_raw_reviews r ON r.sku = s.sku
JOIN review_relevance USING (review_id)
LEFT JOIN variant_ratings v ON v.sku = s.sku AND v.variant = 'relevant'
GROUP BY ALL
