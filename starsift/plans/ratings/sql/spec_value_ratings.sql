-- The rating of each specification value within its category.
WITH objects AS (
    SELECT id, CASE WHEN json_valid(specs_json) THEN specs_json END AS specs FROM products
), members AS (
    SELECT o.id AS product_id, m.key AS spec_key, m.atom ->> '$' AS spec_value, m.type AS kind
    FROM objects o, json_each(o.specs) m
    WHERE json_type(o.specs) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY o.id, m.key ORDER BY m.id DESC) = 1
)
SELECT category_id, spec_key, spec_value, count(DISTINCT product_id) AS product_count,
    count(*) AS reviews_count, avg(rating) AS rating_raw,
    (sum(rating) + 20 * prior_mean) / (count(*) + 20) AS rating_smoothed
FROM export_raw_reviews
JOIN members USING (product_id)
JOIN category_priors USING (category_id)
WHERE kind = 'VARCHAR'
GROUP BY category_id, spec_key, spec_value, prior_mean
