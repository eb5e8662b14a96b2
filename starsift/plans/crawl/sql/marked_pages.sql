-- Each distinct snapshot with its bot-check marker and, if it is part of a visit, the visit's URL.
SELECT DISTINCT *,
    CASE WHEN kind IN ('product', 'reviews') THEN rtrim(split_part(product_url, '?', 1), '/') || '/' END AS url,
    [
        marker FOR marker IN [
            'cf-chl-', '/cdn-cgi/challenge', '/cdn-cgi/l/chk_captcha', 'managed challenge', 'just a moment',
            'checking your browser', 'cf-ray'
        ] IF contains(lower(html), marker)
    ][1] AS marker
FROM snapshots
