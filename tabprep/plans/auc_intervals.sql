-- Every pair of a label-1 and a label-0 row of a model and segment is compared.
WITH usable AS (
  SELECT model, segment, score, label, row_number() OVER () AS place FROM model_scores
  WHERE label IN (0, 1) AND score IS NOT NULL AND lower(CAST(score AS VARCHAR)) NOT LIKE '%nan%'
),
won AS (
  SELECT a.model, a.segment, a.place AS one, b.place AS zero,
         CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END AS share
  FROM usable a JOIN usable b ON a.model = b.model AND a.segment = b.segment AND a.label = 1 AND b.label = 0
),
ones AS (SELECT model, segment, avg(share) AS placement FROM won GROUP BY model, segment, one),
zeros AS (SELECT model, segment, avg(share) AS placement FROM won GROUP BY model, segment, zero),
errors AS (
  SELECT model, segment, a.auc, sqrt(a.v / a.k + b.v / b.k) AS standard_error
  FROM (SELECT model, segment, avg(placement) AS auc, var_samp(placement) AS v, count(*) AS k FROM ones GROUP BY ALL) a
  JOIN (SELECT model, segment, var_samp(placement) AS v, count(*) AS k FROM zeros GROUP BY ALL) b USING (model, segment)
)
SELECT g.model, g.segment, e.auc, e.standard_error,
       CASE WHEN e.standard_error IS NOT NULL THEN greatest(e.auc - 1.96 * e.standard_error, 0) END AS lower,
       CASE WHEN e.standard_error IS NOT NULL THEN least(e.auc + 1.96 * e.standard_error, 1) END AS upper
FROM (SELECT DISTINCT model, segment FROM usable) g LEFT JOIN errors e USING (model, segment)
