-- The bot checks and the pages that share a visit with one.
SELECT snapshot_id, kind, page_url, fetched_at, marker
FROM marked_pages
QUALIFY marker IS NOT NULL OR (url IS NOT NULL AND count(marker) OVER (PARTITION BY url, fetched_at) > 0)
