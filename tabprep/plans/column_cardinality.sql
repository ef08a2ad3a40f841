-- Rows and distinct values per variable, most distinct first.
WITH lv AS (
  SELECT variable, coalesce(value, '') AS value
  FROM (SELECT COLUMNS('^VAR') FROM applicant_train) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^VAR')))
)
SELECT variable, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT value) AS BIGINT) AS "distinct"
FROM lv GROUP BY variable ORDER BY "distinct" DESC, variable
