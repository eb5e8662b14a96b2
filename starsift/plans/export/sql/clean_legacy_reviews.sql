-- The legacy rows that have a numeric rating, a SKU and a text, typed.
WITH squashed AS (
    SELECT review_id,
        trim(regexp_replace(coalesce(COLUMNS(* EXCLUDE review_id), ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'))
    FROM legacy_reviews
), typed AS (
    SELECT *, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' AS number,
        CASE WHEN regexp_full_match(rating, number) THEN TRY_CAST(rating AS DOUBLE) END AS stars,
        CASE WHEN regexp_full_match(category_id, number) THEN TRY_CAST(category_id AS DECIMAL(38, 18)) END AS id
    FROM squashed AS named(review_id, sku, brand, category_id, category_name, rating, text)
)
SELECT review_id, sku, brand, CASE WHEN id = trunc(id) THEN TRY_CAST(id AS BIGINT) END AS category_id,
    category_name, greatest(1, least(5, trunc(stars)))::INT AS rating, text
FROM typed
WHERE stars IS NOT NULL AND sku != '' AND text != ''
