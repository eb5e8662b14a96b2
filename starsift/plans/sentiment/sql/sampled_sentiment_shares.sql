-- The sentiment shares among the 2,000 reviews of each category with the smallest draw.
WITH drawn AS (
    SELECT category_id, sentiment, count(*) OVER (PARTITION BY category_id) AS reviews_count
    FROM flagged_reviews
    WHERE category_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY md5('42:' || review_id)) <= 2000
)
SELECT category_id, reviews_count, count(*) AS sampled, avg((sentiment = 'neg')::INT) AS share_neg,
    avg((sentiment = 'neu')::INT) AS share_neu, avg((sentiment = 'pos')::INT) AS share_pos
FROM drawn
GROUP BY ALL
