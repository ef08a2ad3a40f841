-- Missing rows and their share per variable.
WITH lv AS (
  SELECT variable, coalesce(value, '') AS value
  FROM (SELECT COLUMNS('^VAR') FROM applicant_train) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^VAR')))
)
SELECT variable, CAST(count(*) FILTER (WHERE value = '') AS BIGINT) AS missing,
       count(*) FILTER (WHERE value = '') / count(*) AS missing_fraction
FROM lv GROUP BY variable
