-- Every model's verdict on each exported review.
WITH shifted AS (
    SELECT *, logit - max(logit) OVER (PARTITION BY review_id, model) AS gap FROM class_logits
), verdicts AS (
    SELECT review_id, model, arg_min(label, class_no) FILTER (gap = 0) AS label_raw,
        1 / sum(exp(gap)) AS confidence
    FROM shifted
    GROUP BY ALL
)
SELECT review_id, model, label_raw,
    CASE WHEN label_raw IN ('LABEL_0', 'negative', 'NEGATIVE') THEN 'neg'
        WHEN label_raw IN ('LABEL_1', 'neutral', 'NEUTRAL') THEN 'neu'
        WHEN label_raw IN ('LABEL_2', 'positive', 'POSITIVE') THEN 'pos' ELSE label_raw END AS label,
    confidence
FROM verdicts
