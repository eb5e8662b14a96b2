-- The bot checks and empty pages of each hour and kind.
SELECT to_timestamp(epoch_us(fetched_at) // 3600000000 * 3600) AS hour_start, kind, count(*) AS pages,
    count(marker) AS challenged, count(*) FILTER (coalesce(html, '') = '') AS empty_pages,
    challenged / pages AS challenge_share
FROM marked_pages
GROUP BY hour_start, kind
