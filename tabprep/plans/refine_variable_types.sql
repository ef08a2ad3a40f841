-- Numeric variables that behave like codes become strings, with the reason.
WITH lv AS (
  SELECT variable, coalesce(value, '') AS value
  FROM (SELECT COLUMNS('^VAR') FROM applicant_train) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^VAR')))
),
f AS (
  SELECT variable,
         count(*) AS rows,
         count(DISTINCT value) AS distinct_values,
         count(*) FILTER (WHERE value = '') AS missing,
         count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+')) AS ints,
         count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+\.[0-9]+')) AS doubles,
         count(*) FILTER (WHERE regexp_matches(value, '^[0-9]{2}[A-Z]{3}[0-9]{2}')) AS dates,
         count(*) FILTER (WHERE value IN ('true', 'false')) AS bools,
         max(TRY_CAST(value AS DOUBLE)) FILTER (WHERE regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) AS mx,
         avg(TRY_CAST(value AS DOUBLE)) FILTER (WHERE regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) AS mean
  FROM lv GROUP BY variable
),
t AS (
  SELECT *, CASE WHEN ints = rows - missing THEN 'integer' WHEN ints + doubles = rows - missing THEN 'double'
                 WHEN dates = rows - missing THEN 'date' WHEN bools = rows - missing THEN 'boolean'
                 ELSE 'string' END AS inferred
  FROM f
),
r AS (
  SELECT variable, inferred,
         CASE WHEN inferred NOT IN ('integer', 'long', 'double') THEN 'unchanged'
              WHEN distinct_values < 5 THEN 'few_values'
              WHEN missing / rows > 0.9 THEN 'mostly_missing'
              WHEN distinct_values < 50 AND coalesce(CASE WHEN mean = 0 THEN mx > 0 ELSE mx / mean > 10 END, false) THEN 'outlier'
              ELSE 'numeric' END AS reason
  FROM t
)
SELECT variable,
       CASE WHEN reason = 'unchanged' THEN inferred WHEN reason = 'numeric' THEN 'double' ELSE 'string' END AS data_type,
       reason
FROM r
