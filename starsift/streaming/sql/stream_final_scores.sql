-- The stream must end where the batch scoring does.
SELECT sku, category_id, reviews_count, rating_smoothed, COLUMNS('final_score__.*') FROM final_scores
