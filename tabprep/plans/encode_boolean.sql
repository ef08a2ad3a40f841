-- STR_ code of every boolean variable: '0' for false, '1' for true, '' otherwise.
WITH lv AS (
  SELECT ID, variable, raw, coalesce(raw, '') AS value
  FROM (SELECT ID, COLUMNS('^VAR') FROM applicant_train) UNPIVOT INCLUDE NULLS (raw FOR variable IN (COLUMNS('^VAR')))
), facts AS (
  SELECT variable,
         count(*) - count(*) FILTER (WHERE value = '') AS filled,
         count(DISTINCT value) AS distinct_values,
         count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+')) AS ints,
         count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+\.[0-9]+')) AS doubles,
         count(*) FILTER (WHERE regexp_matches(value, '^[0-9]{2}[A-Z]{3}[0-9]{2}')) AS dates,
         count(*) FILTER (WHERE value IN ('true', 'false')) AS bools
  FROM lv GROUP BY variable
),
types AS (
  SELECT variable, distinct_values,
         CASE WHEN ints = filled THEN 'integer' WHEN ints + doubles = filled THEN 'double'
              WHEN dates = filled THEN 'date' WHEN bools = filled THEN 'boolean' ELSE 'string' END AS data_type
  FROM facts
)
SELECT lv.ID, 'STR_' || lv.variable AS "column",
       CASE WHEN lv.raw = 'false' THEN '0' WHEN lv.raw = 'true' THEN '1' ELSE '' END AS value
FROM lv JOIN types USING (variable) WHERE types.data_type = 'boolean'
