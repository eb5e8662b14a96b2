-- The stored reviews whose latest duplicate in the feed is newer, shares some text and reads differently.
SELECT r.id AS review_id, r.product_id, r.combined AS stored_text,
    concat_ws(
        chr(10),
        nullif(trim(regexp_replace(f.text, '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g')), ''),
        'Pros: ' || nullif(trim(regexp_replace(f.pros, '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g')), ''),
        'Cons: ' || nullif(trim(regexp_replace(f.cons, '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g')), '')
    ) AS latest_text,
    d.fetched_at
FROM shape_feed_reviews f
JOIN (SELECT DISTINCT feed_id, fetched_at FROM review_feed) d USING (feed_id)
JOIN products p ON p.url = f.product_url
JOIN squashed_reviews r ON r.product_id = p.id AND r.review_date = f.review_date AND r.rating = f.rating
    AND left(coalesce(r.text, ''), 80) = left(coalesce(f.text, ''), 80)
WHERE regexp_matches(left(f.text, 80), '[^\s\p{Z}\x0b\x1c-\x1f\x85]') AND d.fetched_at > r.created_at
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY d.fetched_at DESC, feed_id DESC) = 1
    AND stored_text != latest_text
