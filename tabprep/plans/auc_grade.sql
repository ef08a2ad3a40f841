-- ROC AUC per model and segment with its five-step grade.
WITH s AS (
  SELECT model, segment, score, label FROM model_scores
  WHERE score IS NOT NULL AND lower(CAST(score AS VARCHAR)) NOT LIKE '%nan%'
    AND label IS NOT NULL AND lower(CAST(label AS VARCHAR)) NOT LIKE '%nan%'
),
g AS (
  SELECT model, segment, score,
         sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS p, sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS q
  FROM s GROUP BY model, segment, score
),
c AS (
  SELECT *, sum(q) OVER (PARTITION BY model, segment ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cq
  FROM g
),
a AS (
  SELECT model, segment, CAST(sum(p) AS BIGINT) AS positives, CAST(sum(q) AS BIGINT) AS negatives,
         CASE WHEN sum(p) > 0 AND sum(q) > 0 THEN sum(p * (cq - q / 2.0)) / (sum(p) * sum(q)) END AS auc
  FROM c GROUP BY model, segment
)
SELECT model, segment, auc,
       CASE WHEN auc IS NULL OR isnan(auc) THEN NULL WHEN auc >= 0.9 THEN 'excellent' WHEN auc >= 0.8 THEN 'decent'
            WHEN auc >= 0.7 THEN 'fair' WHEN auc >= 0.6 THEN 'poor' ELSE 'FAIL' END AS grade
FROM a
