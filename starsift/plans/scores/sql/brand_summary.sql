-- The mean rating and balanced score of each brand.
SELECT brand, count(*) AS skus, sum(reviews_count)::BIGINT AS reviews_count, avg(rating_smoothed) AS avg_base,
    avg(final_score__balanced) AS avg_final_balanced
FROM final_scores
GROUP BY brand
