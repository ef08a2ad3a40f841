-- Rows per distinct number of each variable.
WITH lv AS (
  SELECT variable, coalesce(value, '') AS value
  FROM (SELECT COLUMNS('^VAR') FROM applicant_train) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^VAR')))
), hist AS (
  SELECT variable, TRY_CAST(value AS DOUBLE) AS x, CAST(count(*) AS BIGINT) AS n
  FROM lv WHERE regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')
  GROUP BY variable, x
)
SELECT variable, x, n FROM hist
