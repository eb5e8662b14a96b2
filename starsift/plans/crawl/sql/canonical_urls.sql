-- Every requested address in its stored forms.
WITH requested AS (
    SELECT product_url FROM snapshots
    UNION SELECT product_url FROM product_feed
    UNION SELECT product_url FROM review_feed
), cut AS (
    SELECT product_url, split_part(product_url, '?', 1) AS path FROM requested WHERE product_url IS NOT NULL
)
SELECT product_url AS raw_url, rtrim(path, '/') || '/' AS canonical_url,
    canonical_url || 'comments/' AS comments_url,
    nullif(regexp_extract(canonical_url, '/p([0-9]+)/', 1), '') AS source_product_id,
    CASE WHEN regexp_matches(path, '/p[0-9]+/') THEN if(path LIKE '%/', path, path || '/') END AS strict_url
FROM cut
