-- Whether each visit is blocked, incomplete or ok.
SELECT url AS product_url, fetched_at,
    CASE WHEN count(marker) > 0 THEN 'blocked'
        WHEN count(DISTINCT kind) < 2 OR count(html) < count(*) THEN 'incomplete' ELSE 'ok' END AS status
FROM marked_pages
WHERE url IS NOT NULL
GROUP BY url, fetched_at
