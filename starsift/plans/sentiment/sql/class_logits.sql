-- The logit of every class of every model for each exported review.
WITH tokens AS (
    SELECT review_id, unnest(regexp_extract_all(lower(text), '\pL+')[:256]) AS token FROM export_raw_reviews
), terms AS (
    SELECT review_id, model, class_no, weight FROM tokens JOIN model_weights USING (token)
    UNION ALL
    SELECT review_id,
        unnest((SELECT list({'m': model, 'c': class_no, 'w': bias}) FROM model_classes), recursive := true)
    FROM export_raw_reviews
)
SELECT review_id, model, class_no, label, sum(weight) AS logit
FROM terms
JOIN model_classes USING (model, class_no)
GROUP BY ALL
