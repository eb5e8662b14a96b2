-- Current ratings, scored with the features of the reviews stored before September 2024.
SELECT sku, pos IS NOT NULL AS has_features, reviews_count, coalesce(pos, 0) AS share_pos,
    coalesce(neu, 1) AS share_neu, coalesce(neg, 0) AS share_neg, coalesce(relevant, 1) AS relevant_rate,
    coalesce(mismatch, 0) AS mismatch_rate, base_score,
    max(final_score) FILTER (scenario = 'soft') AS final_score__soft,
    max(final_score) FILTER (scenario = 'balanced') AS final_score__balanced,
    max(final_score) FILTER (scenario = 'strict') AS final_score__strict,
    max(final_score) FILTER (scenario = 'very_strict') AS final_score__very_strict
FROM penalty_grid
WHERE features = 'older'
GROUP BY ALL
