-- The known products that were never captured, failed last time or are stale.
WITH candidates AS (
    SELECT DISTINCT rtrim(split_part(product_url, '?', 1), '/') || '/' AS product_url
    FROM (SELECT product_url FROM manifest_entries UNION ALL SELECT url FROM products)
), judged AS (
    SELECT product_url,
        CASE WHEN count(status) = 0 THEN 'not_captured' WHEN arg_max(status, fetched_at) != 'ok' THEN 'failed'
            WHEN max(fetched_at) < (SELECT max(fetched_at) FROM snapshots) - INTERVAL 168 HOUR THEN 'stale'
        END AS reason,
        max(fetched_at) FILTER (status = 'ok') AS last_ok_at
    FROM candidates
    LEFT JOIN visit_statuses USING (product_url)
    WHERE regexp_matches(product_url, '/p[0-9]+/')
    GROUP BY product_url
)
SELECT product_url, row_number() OVER (ORDER BY product_url) - 1 AS idx, reason, last_ok_at
FROM judged
WHERE reason IS NOT NULL
