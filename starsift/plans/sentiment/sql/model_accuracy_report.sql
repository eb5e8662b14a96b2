-- Precision, recall and F1 of each model and sentiment against the hand labels.
WITH classes AS (
    SELECT DISTINCT model, unnest(['neg', 'neu', 'pos']) AS sentiment FROM model_classes
), judged AS (
    SELECT model, label, sentiment AS truth
    FROM multi_model_sentiment
    JOIN sentiment_labels USING (review_id)
    WHERE sentiment IN ('neg', 'neu', 'pos')
)
SELECT model, sentiment, count(*) FILTER (truth = sentiment) AS support,
    count(*) FILTER (label = sentiment) AS predicted,
    count(*) FILTER (label = sentiment AND truth = sentiment) AS correct,
    correct / nullif(predicted, 0) AS precision_rate, correct / nullif(support, 0) AS recall_rate,
    2 * correct / nullif(predicted + support, 0) AS f1
FROM classes
LEFT JOIN judged USING (model)
GROUP BY model, sentiment
