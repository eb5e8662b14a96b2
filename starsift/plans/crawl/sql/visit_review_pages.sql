-- The review pages of each visit before its first repeated address, at most 200.
WITH numbered AS (
    SELECT snapshot_id, url AS product_url, fetched_at, page_url, page_no,
        (row_number() OVER visit)::INT AS seq, count(DISTINCT page_url) OVER visit AS addresses
    FROM marked_pages
    WHERE kind = 'reviews' AND url IS NOT NULL
    WINDOW visit AS (PARTITION BY url, fetched_at ORDER BY page_no, snapshot_id)
)
SELECT * EXCLUDE addresses FROM numbered WHERE addresses = seq AND seq <= 200
