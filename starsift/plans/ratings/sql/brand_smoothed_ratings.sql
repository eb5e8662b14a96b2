-- The brands of each category, rated and ranked.
WITH brands AS (
    SELECT category_id, brand, count(DISTINCT sku) AS skus, count(*) AS reviews_count,
        avg(rating) AS rating_raw, prior_mean AS category_mean,
        (sum(rating) + 20 * prior_mean) / (count(*) + 20) AS rating_smoothed
    FROM export_raw_reviews
    JOIN category_priors USING (category_id)
    WHERE brand != ''
    GROUP BY category_id, brand, prior_mean
)
SELECT *, (rank() OVER (PARTITION BY category_id ORDER BY round(rating_smoothed, 9) DESC))::INT AS place
FROM brands
