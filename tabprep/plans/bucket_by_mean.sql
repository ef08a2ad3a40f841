-- STR_<name>_VAL label of every numeric value against the mean.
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
), nums AS (
  SELECT lv.ID, lv.variable, lv.value,
         CASE WHEN regexp_full_match(lv.value, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(lv.value AS DOUBLE) END AS x
  FROM lv JOIN types USING (variable) WHERE types.data_type IN ('integer', 'double')
),
stats AS (
  SELECT variable, max(x) AS mx, avg(x) AS mean FROM nums GROUP BY variable
),
seconds AS (
  SELECT s.variable, s.mx, s.mean, coalesce(max(n.x) FILTER (WHERE n.x < s.mx), s.mx) AS second
  FROM stats s JOIN nums n USING (variable) GROUP BY s.variable, s.mx, s.mean
)
SELECT n.ID, 'STR_' || n.variable || '_VAL' AS "column",
       CASE WHEN n.x IS NULL THEN 'missing' WHEN n.x <= s.mean THEN '<=m' ELSE '>m' END AS value
FROM nums n JOIN stats s USING (variable)
