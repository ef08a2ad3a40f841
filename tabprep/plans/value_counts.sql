-- Rows per (variable, value) of applicant_train, NULL folded into ''.
WITH lv AS (
  SELECT variable, coalesce(value, '') AS value
  FROM (SELECT COLUMNS('^VAR') FROM applicant_train) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^VAR')))
)
SELECT variable, value, CAST(count(*) AS BIGINT) AS n FROM lv GROUP BY variable, value
