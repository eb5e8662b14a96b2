-- What becomes of the delivered pages of each day and kind.
WITH pages AS (
    SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day, kind, snapshot_id, length(html) AS chars,
        coalesce(html, '') != ''
            AND (kind = 'category' OR (kind IN ('product', 'reviews') AND product_url IS NOT NULL)) AS valid,
        count(*) AS copies
    FROM snapshots
    GROUP BY ALL
)
SELECT fetch_day, kind, sum(copies)::BIGINT AS delivered, (sum(copies) - count(*))::BIGINT AS repeats,
    count(*) FILTER (NOT valid) AS rejected, count(*) FILTER (valid) AS archived,
    coalesce(sum(chars) FILTER (valid), 0)::BIGINT AS html_chars
FROM pages
GROUP BY ALL
