-- The verdicts on reviews stored from May 2025 on, and whether their text was seen before.
WITH dated AS (
    SELECT f.review_id, f.text, f.sentiment, f.sent_score, r.created_at < '2025-05-01 00:00:00+00' AS earlier
    FROM flagged_reviews f
    JOIN reviews r ON r.id = f.review_id
)
SELECT review_id, sentiment, sent_score,
    if(text IN (SELECT text FROM dated WHERE earlier), 'reused', 'classified') AS origin
FROM dated
WHERE NOT earlier
