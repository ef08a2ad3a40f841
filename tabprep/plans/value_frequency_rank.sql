-- The five most frequent values of each variable.
WITH lv AS (
  SELECT variable, coalesce(value, '') AS value
  FROM (SELECT COLUMNS('^VAR') FROM applicant_train) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^VAR')))
),
vc AS (SELECT variable, value, CAST(count(*) AS BIGINT) AS n FROM lv GROUP BY variable, value),
r AS (SELECT variable, CAST(row_number() OVER (PARTITION BY variable ORDER BY n DESC, value) AS INTEGER) AS rank, value, n FROM vc)
SELECT variable, rank, value, n FROM r WHERE rank <= 5
