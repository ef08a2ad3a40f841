-- Rows per variable that are empty or look integer, double, date-like or boolean.
WITH lv AS (
  SELECT variable, coalesce(value, '') AS value
  FROM (SELECT COLUMNS('^VAR') FROM applicant_train) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^VAR')))
)
SELECT variable,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE value = '') AS BIGINT) AS empty,
       CAST(count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+')) AS BIGINT) AS integer,
       CAST(count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+\.[0-9]+')) AS BIGINT) AS double,
       CAST(count(*) FILTER (WHERE regexp_matches(value, '^[0-9]{2}[A-Z]{3}[0-9]{2}')) AS BIGINT) AS date,
       CAST(count(*) FILTER (WHERE value IN ('true', 'false')) AS BIGINT) AS boolean
FROM lv GROUP BY variable
