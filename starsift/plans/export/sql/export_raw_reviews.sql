-- The reviews that have a rating, a text and a product with a SKU, cleaned.
SELECT r.id AS review_id, r.product_id, greatest(1, least(5, r.rating)) AS rating, r.combined AS text,
    r.pros, r.cons, r.review_date,
    trim(regexp_replace(coalesce(r.source_url, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g')) AS review_url,
    p.id AS product_pk, p.title AS product_name, p.brand, p.sku, p.url AS product_url, p.category_id,
    trim(regexp_replace(coalesce(c.name, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g')) AS category_name
FROM squashed_reviews r
JOIN squashed_products p ON p.id = r.product_id
LEFT JOIN categories c ON c.id = p.category_id
WHERE r.rating IS NOT NULL AND r.combined != '' AND p.sku != ''
