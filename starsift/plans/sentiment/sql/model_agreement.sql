-- Cohen's kappa for each two models.
WITH verdicts AS (
    SELECT review_id, model, label FROM multi_model_sentiment
), shares AS (
    SELECT model, label, count(*) / sum(count(*)) OVER (PARTITION BY model) AS share
    FROM verdicts
    GROUP BY model, label
)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n, count(*) FILTER (a.label = b.label) AS agreed,
    count(*) FILTER ((a.label, b.label) IN (('neg', 'pos'), ('pos', 'neg'))) AS opposite,
    agreed / n AS agreement, avg(coalesce(s.share, 0)) AS chance,
    (agreement - chance) / nullif(1 - chance, 0) AS kappa
FROM verdicts a
JOIN verdicts b ON b.review_id = a.review_id AND a.model < b.model
LEFT JOIN shares s ON s.model = b.model AND s.label = a.label
GROUP BY a.model, b.model
