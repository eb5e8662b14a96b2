-- The default model's verdict on each exported review.
SELECT review_id, label_raw AS sent_label_raw, confidence AS sent_score,
    coalesce([name FOR name IN ['neg', 'neu', 'pos'] IF contains(lower(label_raw), name)][1], 'neu') AS sentiment
FROM multi_model_sentiment
WHERE model = 'base'
