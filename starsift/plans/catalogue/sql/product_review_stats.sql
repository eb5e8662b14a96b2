-- Each product's review count and mean rating.
SELECT p.id AS product_id, p.url, count(r.id) AS reviews_count, count(r.rating) AS rated_count,
    avg(greatest(1, least(5, r.rating))) FILTER (r.rating IS NOT NULL) AS rating_avg
FROM products p
LEFT JOIN reviews r ON r.product_id = p.id
GROUP BY p.id, p.url
