-- The reviews whose text contradicts their stars.
SELECT review_id, sku, rating, text, sentiment, sent_score, relevant FROM flagged_reviews WHERE mismatch
