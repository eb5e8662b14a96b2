-- Each SKU's penalty under every combination of parameters, with current and with older features.
WITH rates AS (
    SELECT 'current' AS features, sku, sent_pos_share AS pos, sent_neu / reviews_count AS neu,
        sent_neg_share AS neg, relevant_share AS relevant, mismatch_share AS mismatch
    FROM sku_sentiment_features
    UNION ALL
    SELECT 'older', sku, avg((sentiment = 'pos')::INT), avg((sentiment = 'neu')::INT),
        avg((sentiment = 'neg')::INT), avg(relevant::INT), avg(mismatch::INT)
    FROM flagged_reviews
    WHERE review_id IN (SELECT id FROM reviews WHERE created_at < '2024-09-01 00:00:00+00')
    GROUP BY sku
), rated AS (
    SELECT *, unnest(['current', 'older']) AS features FROM sku_smoothed_ratings
), combinations AS (
    SELECT *, unnest(range(128)) AS i FROM rated LEFT JOIN rates USING (sku, features)
)
SELECT *, [0.4, 0.8, 1.3, 1.7][i % 4 + 1]::DOUBLE AS lam,
    [1.0, 1.2, 1.5, 1.8][i // 4 % 4 + 1]::DOUBLE AS gamma,
    [0.5, 1.0, 1.5, 2.0][i // 16 % 4 + 1]::DOUBLE AS beta, [10, 15][i // 64 + 1] AS min_reviews,
    CASE [lam, gamma, beta, min_reviews]
        WHEN [0.4, 1.0, 0.5, 10] THEN 'soft' WHEN [0.8, 1.2, 1.0, 10] THEN 'balanced'
        WHEN [1.3, 1.5, 1.5, 10] THEN 'strict' WHEN [1.7, 1.8, 2.0, 15] THEN 'very_strict' END AS scenario,
    greatest(1, least(5, rating_smoothed)) AS base_score,
    lam * pow(coalesce(neg, 0), gamma) AS negativity, 1 + beta * coalesce(mismatch, 0) AS mismatch_boost,
    0.5 + 0.5 * coalesce(relevant, 1) AS trust, least(1, reviews_count / min_reviews) AS confidence,
    negativity * mismatch_boost * trust * confidence AS penalty,
    greatest(1, base_score - penalty) AS final_score
FROM combinations
