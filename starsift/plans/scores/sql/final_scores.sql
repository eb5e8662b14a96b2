-- Each SKU's score in the four scenarios.
SELECT sku, brand, category_id, category_name, reviews_count, rating_raw, rating_smoothed, base_score,
    max(final_score) FILTER (scenario = 'soft') AS final_score__soft,
    max(final_score) FILTER (scenario = 'balanced') AS final_score__balanced,
    max(final_score) FILTER (scenario = 'strict') AS final_score__strict,
    max(final_score) FILTER (scenario = 'very_strict') AS final_score__very_strict
FROM penalty_grid
WHERE features = 'current'
GROUP BY ALL
