-- The ten best and worst SKUs of each category.
WITH sides AS (
    SELECT *, unnest(['best', 'worst']) AS side, unnest([-1, 1]) AS direction
    FROM final_scores
    WHERE category_id IS NOT NULL
)
SELECT category_id, side, (row_number() OVER ranking)::INT AS place, sku, brand, reviews_count,
    final_score__balanced
FROM sides
WINDOW ranking AS (
    PARTITION BY category_id, side ORDER BY direction * round(final_score__balanced, 9), reviews_count DESC, sku
)
QUALIFY place <= 10
