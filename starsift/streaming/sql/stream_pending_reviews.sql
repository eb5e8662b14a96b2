-- The feed reviews of products that are not stored, and when the product feed first has them.
WITH sightings AS (
    SELECT rtrim(split_part(product_url, '?', 1), '/') || '/' AS url, min(fetched_at) AS product_seen_at
    FROM product_feed
    GROUP BY url
)
SELECT feed_id, product_url, if(product_seen_at IS NULL, 'waiting', 'linked') AS state, product_seen_at
FROM shape_feed_reviews
LEFT JOIN sightings ON url = product_url
WHERE product_url NOT IN (SELECT url FROM products)
