-- The SKUs with several brands or categories.
WITH listings AS (
    SELECT sku, nullif(brand, '') AS brand, category_id,
        count(*) OVER (PARTITION BY sku, brand) AS brand_votes,
        count(*) OVER (PARTITION BY sku, category_id) AS category_votes
    FROM squashed_products
    WHERE sku != ''
)
SELECT sku, count(*) AS product_count, count(DISTINCT brand) AS brand_count,
    count(DISTINCT category_id) AS category_count,
    any_value(brand ORDER BY brand_votes DESC, brand) AS top_brand,
    any_value(category_id ORDER BY category_votes DESC, category_id) AS top_category_id
FROM listings
GROUP BY sku
HAVING brand_count > 1 OR category_count > 1
