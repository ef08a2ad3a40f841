-- Mean over rows holding a number.
WITH lv AS (
  SELECT variable, coalesce(value, '') AS value
  FROM (SELECT COLUMNS('^VAR') FROM applicant_train) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^VAR')))
)
SELECT variable, avg(TRY_CAST(value AS DOUBLE)) AS mean
FROM lv WHERE regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') GROUP BY variable
