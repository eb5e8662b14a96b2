-- The sentiment features of each SKU.
SELECT sku, count(*) AS reviews_count, count(*) FILTER (sentiment = 'pos') AS sent_pos,
    count(*) FILTER (sentiment = 'neu') AS sent_neu, count(*) FILTER (sentiment = 'neg') AS sent_neg,
    avg(relevant::INT) AS relevant_share, avg(mismatch::INT) AS mismatch_share,
    avg(sent_score) AS avg_sent_score,
    sent_pos / reviews_count AS sent_pos_share, sent_neg / reviews_count AS sent_neg_share
FROM flagged_reviews
GROUP BY sku
