-- Value counts under the full-table key: stored counts reused, the other variables counted.
WITH lv AS (
  SELECT variable, coalesce(value, '') AS value
  FROM (SELECT COLUMNS('^VAR') FROM applicant_train) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^VAR')))
),
wanted AS (SELECT DISTINCT variable FROM lv),
stored AS (SELECT DISTINCT * FROM count_cache WHERE dataset_key = 'applicant_train:1.0:0'),
reused AS (
  SELECT dataset_key, variable, value, CAST(sum(n) AS BIGINT) AS n FROM stored
  WHERE variable IN (SELECT variable FROM wanted) GROUP BY dataset_key, variable, value
),
fresh AS (
  SELECT 'applicant_train:1.0:0' AS dataset_key, variable, value, CAST(count(*) AS BIGINT) AS n FROM lv
  WHERE variable NOT IN (SELECT variable FROM stored) GROUP BY variable, value
)
SELECT * FROM reused UNION ALL SELECT * FROM fresh
