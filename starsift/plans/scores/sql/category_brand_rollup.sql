-- Scores by category and brand with all subtotals.
SELECT ['category_brand', 'category', 'brand', 'all'][grouping(category_id, brand) + 1] AS level,
    category_id, brand, count(*) AS skus, sum(reviews_count)::BIGINT AS reviews_count,
    avg(base_score) AS avg_base, avg(final_score__balanced) AS avg_final,
    median(final_score__balanced) AS median_final,
    sum(final_score__balanced * reviews_count) / sum(reviews_count) AS weighted_final
FROM final_scores
GROUP BY CUBE (category_id, brand)
HAVING count(*) > 0
