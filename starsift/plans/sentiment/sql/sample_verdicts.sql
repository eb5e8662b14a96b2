-- The model comparison without its timings.
SELECT model, count(*) AS n, avg(confidence) AS avg_conf, avg((label = 'neg')::INT) AS share_neg,
    avg((label = 'neu')::INT) AS share_neu, avg((label = 'pos')::INT) AS share_pos
FROM multi_model_sentiment
JOIN review_sample USING (review_id)
GROUP BY model
