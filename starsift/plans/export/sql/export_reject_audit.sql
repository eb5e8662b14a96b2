-- The stored reviews of each category by the first cleaning rule that drops them.
SELECT p.category_id,
    CASE WHEN p.id IS NULL THEN 'no_product' WHEN r.rating IS NULL THEN 'no_rating'
        WHEN p.sku = '' THEN 'no_sku' WHEN r.combined = '' THEN 'no_text' ELSE 'exported' END AS outcome,
    count(*) AS review_count,
    count(DISTINCT r.product_id) AS product_count,
    count(*) FILTER (r.rating < 1 OR r.rating > 5) AS out_of_range,
    count(*) FILTER (r.review_date IS NULL) AS undated
FROM squashed_reviews r
LEFT JOIN squashed_products p ON p.id = r.product_id
GROUP BY ALL
