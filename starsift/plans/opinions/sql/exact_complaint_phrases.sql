-- The true count of every two-word phrase in one- and two-star reviews.
WITH lines AS (
    SELECT regexp_extract_all(lower(unnest(string_split(text, chr(10)))), '\pL+') AS words
    FROM export_raw_reviews
    WHERE rating <= 2
), phrases AS (
    SELECT unnest([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS phrase FROM lines
)
SELECT phrase, count(*) AS mentions FROM phrases GROUP BY phrase
