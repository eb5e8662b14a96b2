-- The mean rating and balanced score of each category.
SELECT category_id, category_name, count(*) AS skus, avg(rating_smoothed) AS avg_base,
    avg(final_score__balanced) AS avg_final_balanced
FROM final_scores
WHERE category_id IS NOT NULL
GROUP BY ALL
