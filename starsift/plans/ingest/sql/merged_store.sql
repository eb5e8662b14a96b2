-- The products, with their categories and review counts, after both feeds have been ingested; without new ids.
WITH offered AS (
    SELECT f.feed_id, p.url, p.stored_id, f.review_date, f.rating, left(coalesce(f.text, ''), 80) AS start
    FROM shape_feed_reviews f
    JOIN merged_products p ON p.url = f.product_url
), added AS (
    SELECT DISTINCT url, review_date, rating, start, if(review_date IS NULL OR rating IS NULL, feed_id, NULL) AS own
    FROM offered o
    WHERE NOT EXISTS (
        SELECT 1 FROM reviews r
        WHERE r.product_id = o.stored_id AND r.review_date = o.review_date AND r.rating = o.rating
            AND left(coalesce(r.text, ''), 80) = o.start
    )
), counted AS (
    SELECT *, (SELECT count(*) FROM added a WHERE a.url = p.url) AS reviews_added FROM merged_products p
)
SELECT p.url, p.stored_id, p.category_url, c.name AS category_name,
    p.title, p.brand, p.sku, p.description_text, p.specs_json, p.updated_at, p.reviews_added,
    p.reviews_added + (SELECT count(*) FROM reviews r WHERE r.product_id = p.stored_id) AS reviews_total
FROM counted p
LEFT JOIN merged_categories c ON c.url = p.category_url
