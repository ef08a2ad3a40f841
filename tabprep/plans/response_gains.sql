-- Responders reached among the best-scored 10%, 20%, ... of each model and held-out segment; ties share the cut.
WITH s AS (
  SELECT model, segment, score, label FROM model_scores
  WHERE score IS NOT NULL AND lower(CAST(score AS VARCHAR)) NOT LIKE '%nan%'
    AND label IS NOT NULL AND lower(CAST(label AS VARCHAR)) NOT LIKE '%nan%'
),
r AS (
  SELECT *, rank() OVER (PARTITION BY model, segment ORDER BY score DESC) - 1 AS above,
         count(*) OVER (PARTITION BY model, segment, score) AS tied,
         count(*) OVER (PARTITION BY model, segment) AS rows,
         sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY model, segment) AS responders
  FROM s
),
d AS (SELECT CAST(unnest(range(10, 101, 10)) AS INTEGER) AS depth),
g AS (
  SELECT model, segment, depth, any_value(rows) AS rows, any_value(responders) AS responders,
         any_value(rows) * depth / 100.0 AS contacted,
         sum(CASE WHEN label = 1 THEN least(greatest((rows * depth / 100.0 - above) / tied, 0.0), 1.0) ELSE 0.0 END) AS reached
  FROM r CROSS JOIN d GROUP BY model, segment, depth
)
SELECT model, segment, depth, CAST(contacted AS DOUBLE) AS contacted, CAST(reached AS DOUBLE) AS reached,
       CASE WHEN responders > 0 THEN (reached / contacted) / (responders / rows) END AS lift
FROM g
