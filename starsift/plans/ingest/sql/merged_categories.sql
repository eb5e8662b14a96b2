-- The categories after merging the product feed, without the ids of new ones.
WITH incoming AS (
    SELECT category_url AS url, first(category_name ORDER BY fetched_at DESC, feed_id DESC) AS name
    FROM product_feed
    WHERE category_url != 'about:unknown'
    GROUP BY category_url
    UNION ALL SELECT 'about:unknown', 'Unknown'
)
SELECT coalesce(i.url, c.url) AS url, c.id AS stored_id, if(i.url IS NULL, c.name, i.name) AS name,
    CASE WHEN c.id IS NULL THEN 'inserted' WHEN i.url IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM categories c
FULL JOIN incoming i ON i.url = c.url
