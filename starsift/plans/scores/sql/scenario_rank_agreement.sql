-- Spearman's correlation and the shifts between each two rankings.
WITH measures AS (
    SELECT sku, unnest(range(6)) AS number,
        unnest(['raw', 'base', 'soft', 'balanced', 'strict', 'very_strict']) AS measure,
        round(unnest([
            rating_raw, base_score,
            final_score__soft, final_score__balanced, final_score__strict, final_score__very_strict
        ]), 9) AS score
    FROM final_scores
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY measure ORDER BY score DESC)
        + (count(*) OVER (PARTITION BY measure, score) - 1) / 2 AS place
    FROM measures
)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS skus,
    nullif(corr(a.place, b.place), 'NaN'::DOUBLE) AS spearman,
    avg(abs(a.place - b.place)) AS mean_shift, max(abs(a.place - b.place)) AS max_shift
FROM ranked a
JOIN ranked b ON b.sku = a.sku AND a.number < b.number
GROUP BY ALL
