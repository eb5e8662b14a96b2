-- Each SKU's star counts, most frequent attributes and smoothed rating.
WITH voted AS (
    SELECT *, count(*) OVER (PARTITION BY sku, category_id) AS category_votes,
        count(*) OVER (PARTITION BY sku, category_name) AS name_votes,
        count(*) OVER (PARTITION BY sku, brand) AS brand_votes
    FROM export_raw_reviews
), skus AS (
    SELECT sku, count(*) FILTER (rating = 1) AS n_1, count(*) FILTER (rating = 2) AS n_2,
        count(*) FILTER (rating = 3) AS n_3, count(*) FILTER (rating = 4) AS n_4,
        count(*) FILTER (rating = 5) AS n_5, count(*) AS reviews_count,
        any_value(category_id ORDER BY category_votes DESC, category_id) AS category_id,
        any_value(category_name ORDER BY name_votes DESC, category_name) AS category_name,
        any_value(brand ORDER BY brand_votes DESC, brand) AS brand, avg(rating) AS rating_raw
    FROM voted
    GROUP BY sku
)
SELECT s.*, (s.rating_raw * s.reviews_count + 20 * p.prior_mean) / (s.reviews_count + 20) AS rating_smoothed
FROM skus s
JOIN category_priors p ON p.category_id IS NOT DISTINCT FROM s.category_id
