-- How far each combination of parameters moves the scores.
SELECT lam, gamma, beta, min_reviews, count(*) AS skus,
    avg(final_score) AS avg_final, avg(final_score - base_score) AS avg_delta,
    avg((round(final_score - base_score, 9) < -0.3)::INT) AS share_drop_gt_0_3,
    avg((round(final_score - base_score, 9) < -0.7)::INT) AS share_drop_gt_0_7,
    avg((round(final_score, 9) < 3)::INT) AS share_final_lt_3
FROM penalty_grid
WHERE features = 'current'
GROUP BY ALL
