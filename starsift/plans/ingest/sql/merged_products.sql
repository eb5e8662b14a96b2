-- The catalogue after merging the product feed, without the ids of new products.
WITH latest AS (
    SELECT *, rtrim(split_part(product_url, '?', 1), '/') || '/' AS url
    FROM product_feed
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, feed_id DESC) = 1
)
SELECT l.url, p.id AS stored_id, if(p.id IS NULL, 'inserted', 'updated') AS action,
    coalesce(l.category_url, 'about:unknown') AS category_url,
    nullif(regexp_extract(l.url, '/p([0-9]+)/', 1), '') AS source_product_id,
    l.title, l.brand, l.sku, l.description_html, l.description_text, l.specs_json, l.fetched_at AS updated_at
FROM latest l
LEFT JOIN products p ON p.url = l.url
UNION ALL
SELECT p.url, p.id, 'kept', c.url, p.source_product_id,
    p.title, p.brand, p.sku, p.description_html, p.description_text, p.specs_json, p.updated_at
FROM products p
LEFT JOIN categories c ON c.id = p.category_id
WHERE p.url NOT IN (SELECT url FROM latest)
