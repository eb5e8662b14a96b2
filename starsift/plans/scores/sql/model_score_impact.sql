-- Each SKU's balanced score under each model.
WITH features AS (
    SELECT sku, model, avg((label = 'neg')::INT) AS sent_neg_share, avg(relevant::INT) AS relevant_share,
        avg(((label = 'neg' AND rating >= 4) OR (label = 'pos' AND rating <= 2))::INT) AS mismatch_share
    FROM flagged_reviews
    JOIN multi_model_sentiment USING (review_id)
    GROUP BY ALL
)
SELECT sku, model, sent_neg_share, mismatch_share, base_score,
    greatest(1, base_score - 0.8 * pow(sent_neg_share, 1.2) * (1 + mismatch_share)
        * (0.5 + 0.5 * relevant_share) * least(1, reviews_count / 10)) AS final_score
FROM features
JOIN final_scores USING (sku)
