-- The distinct feed reviews as rows for the store.
WITH parts AS (
    SELECT DISTINCT *, regexp_extract(
        lower(trim(regexp_replace(coalesce(date_text, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'))),
        '^([0-9]{1,2}) (\pL+) ([0-9]{4})', ['d', 'm', 'y']
    ) AS written
    FROM review_feed
)
SELECT feed_id, rtrim(split_part(product_url, '?', 1), '/') || '/' AS product_url, 'shop' AS source,
    NULL::VARCHAR AS source_review_id, rtrim(split_part(product_url, '?', 1), '/') || '/comments/' AS source_url,
    NULL::VARCHAR AS author_name, NULL::VARCHAR AS author_badge, rating,
    TRY_CAST(nullif(written.y, '0000') || '-' || list_position([
        'січня', 'лютого', 'березня', 'квітня', 'травня', 'червня',
        'липня', 'серпня', 'вересня', 'жовтня', 'листопада', 'грудня'
    ], written.m) || '-' || written.d AS DATE) AS review_date,
    text, pros, cons, NULL::VARCHAR AS raw_json
FROM parts
