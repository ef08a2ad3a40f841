-- Type, rows, distinct values and missing rows per VAR column of applicant_train.
WITH lv AS (
  SELECT variable, coalesce(value, '') AS value
  FROM (SELECT COLUMNS('^VAR') FROM applicant_train) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^VAR')))
),
vc AS (SELECT variable, value, count(*) AS n FROM lv GROUP BY variable, value),
pc AS (
  SELECT variable,
         CAST(sum(n) AS BIGINT) AS rows,
         CAST(count(*) AS BIGINT) AS distinct_values,
         CAST(sum(CASE WHEN value = '' THEN n ELSE 0 END) AS BIGINT) AS empty,
         CAST(sum(CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN n ELSE 0 END) AS BIGINT) AS ints,
         CAST(sum(CASE WHEN regexp_full_match(value, '-?[0-9]+\.[0-9]+') THEN n ELSE 0 END) AS BIGINT) AS doubles,
         CAST(sum(CASE WHEN regexp_matches(value, '^[0-9]{2}[A-Z]{3}[0-9]{2}') THEN n ELSE 0 END) AS BIGINT) AS dates,
         CAST(sum(CASE WHEN value IN ('true', 'false') THEN n ELSE 0 END) AS BIGINT) AS bools
  FROM vc GROUP BY variable
)
SELECT variable,
       CASE WHEN ints = rows - empty THEN 'integer'
            WHEN ints + doubles = rows - empty THEN 'double'
            WHEN dates = rows - empty THEN 'date'
            WHEN bools = rows - empty THEN 'boolean'
            ELSE 'string' END AS data_type,
       rows, distinct_values AS "distinct", empty AS missing
FROM pc
