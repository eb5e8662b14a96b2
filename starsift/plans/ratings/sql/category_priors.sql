-- The star counts and prior of every category and of the whole shop.
WITH counts AS (
    SELECT if(grouping(category_id) = 1, 'global', 'category') AS scope, category_id,
        count(*) FILTER (rating = 1) AS n_1, count(*) FILTER (rating = 2) AS n_2,
        count(*) FILTER (rating = 3) AS n_3, count(*) FILTER (rating = 4) AS n_4,
        count(*) FILTER (rating = 5) AS n_5, count(*) AS reviews_count, coalesce(avg(rating), 3) AS prior_mean
    FROM export_raw_reviews
    GROUP BY ROLLUP (category_id)
)
SELECT * EXCLUDE prior_mean, coalesce(20 * COLUMNS('^n_(.)$') / nullif(reviews_count, 0), 4) AS "alpha_\1",
    prior_mean
FROM counts
WHERE scope = 'global' OR category_id IS NOT NULL
