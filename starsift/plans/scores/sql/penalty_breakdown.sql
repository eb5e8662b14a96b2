-- The factors of each SKU's penalty in each scenario.
SELECT sku, scenario, base_score, negativity, mismatch_boost, trust, confidence, penalty, final_score
FROM penalty_grid
WHERE features = 'current' AND scenario IS NOT NULL
