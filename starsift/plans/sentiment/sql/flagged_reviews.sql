-- The exported reviews with their sentiment and flags.
SELECT *, (sentiment, rating) IN (('neg', 4), ('neg', 5), ('pos', 1), ('pos', 2)) AS mismatch
FROM export_raw_reviews
JOIN review_sentiment USING (review_id)
JOIN review_relevance USING (review_id)
