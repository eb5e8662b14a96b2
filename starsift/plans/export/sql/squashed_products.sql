-- The stored products with their names and codes squashed.
SELECT id, category_id,
    trim(regexp_replace(coalesce(title, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g')) AS title,
    trim(regexp_replace(coalesce(brand, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g')) AS brand,
    trim(regexp_replace(coalesce(sku, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g')) AS sku,
    trim(regexp_replace(coalesce(url, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g')) AS url,
    trim(regexp_replace(coalesce(source_product_id, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g')) AS number
FROM products
