-- The error of forecasting later stars from past reviews, by prior strength.
WITH trials AS (
    SELECT sku, rating, n, stars, prior_mean, unnest([0, 1, 2, 5, 10, 20, 50, 100, 200]) AS strength
    FROM export_raw_reviews
    JOIN variant_ratings USING (sku)
    WHERE variant = 'past' AND review_date >= '2025-01-01'
), errors AS (
    SELECT *, rating - (stars + strength * prior_mean) / (n + strength) AS miss FROM trials
)
SELECT strength, if(n < 10, 'few', 'many') AS band, count(DISTINCT sku) AS skus, count(*) AS scored,
    sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM errors
GROUP BY ALL
