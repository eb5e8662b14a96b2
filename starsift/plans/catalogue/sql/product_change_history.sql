-- The runs of feed records in which a product stays the same.
WITH counted AS (
    SELECT rtrim(split_part(product_url, '?', 1), '/') || '/' AS url, fetched_at,
        title, brand, sku, category_url, [title, brand, sku, category_url] AS state
    FROM product_feed
    QUALIFY row_number() OVER (PARTITION BY url, fetched_at ORDER BY feed_id DESC) = 1
), marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY url ORDER BY fetched_at) AS changed
    FROM counted
), numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY url ORDER BY fetched_at))::INT AS version FROM marked
)
SELECT url, version, title, brand, sku, category_url, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY url ORDER BY version) AS valid_to, count(*) AS sightings
FROM numbered
GROUP BY url, version, title, brand, sku, category_url
