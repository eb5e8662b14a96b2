-- The ten most named advantages and drawbacks of each category.
WITH sides AS (
    SELECT review_id, category_id, rating, unnest(['pros', 'cons']) AS side, unnest([pros, cons]) AS listed
    FROM export_raw_reviews
    WHERE category_id IS NOT NULL
), pieces AS (
    SELECT *, unnest(string_split(lower(listed), ',')) AS piece FROM sides
), mentioned AS (
    SELECT DISTINCT review_id, category_id, rating, side,
        trim(regexp_replace(coalesce(piece, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g')) AS phrase
    FROM pieces
)
SELECT category_id, side,
    (row_number() OVER (PARTITION BY category_id, side ORDER BY count(*) DESC, phrase))::INT AS place,
    phrase, count(*) AS mentions, avg(rating) AS avg_rating
FROM mentioned
WHERE phrase != ''
GROUP BY category_id, side, phrase
QUALIFY place <= 10
