-- The smoothed ratings from only the past or the relevant reviews, or with the legacy dumps or the feed added.
WITH selected AS (
    SELECT 'past' AS variant, sku, category_id, rating FROM export_raw_reviews WHERE review_date < '2025-01-01'
    UNION ALL
    SELECT 'relevant', sku, category_id, rating
    FROM export_raw_reviews JOIN review_relevance USING (review_id) WHERE relevant
    UNION ALL
    SELECT unnest(['legacy', 'appended']), sku, category_id, rating FROM export_raw_reviews
    UNION ALL
    SELECT 'legacy', sku, category_id, rating FROM clean_legacy_reviews
    UNION ALL
    SELECT 'appended', p.sku, p.category_id, greatest(1, least(5, f.rating))
    FROM review_append a
    JOIN shape_feed_reviews f USING (feed_id)
    JOIN squashed_products p ON p.id = a.product_id
    WHERE a.outcome = 'inserted' AND p.sku != '' AND f.rating IS NOT NULL
        AND NOT regexp_full_match(concat(f.text, f.pros, f.cons), '[\s\p{Z}\x0b\x1c-\x1f\x85]*')
), voted AS (
    SELECT *, count(*) OVER (PARTITION BY variant, sku, category_id) AS votes,
        avg(rating) OVER (PARTITION BY variant, category_id) AS category_mean,
        avg(rating) OVER (PARTITION BY variant) AS shop_mean
    FROM selected
)
SELECT variant, sku, count(*) AS n, sum(rating)::BIGINT AS stars,
    any_value(category_id ORDER BY votes DESC, category_id) AS top_category_id,
    coalesce(
        any_value(category_mean ORDER BY votes DESC, category_id) FILTER (category_id IS NOT NULL),
        any_value(shop_mean)
    ) AS prior_mean,
    (stars + 20 * prior_mean) / (n + 20) AS rating_smoothed
FROM voted
GROUP BY variant, sku
