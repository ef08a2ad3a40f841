-- Label and the integer and double variables as one array per row, missing read as 0.
WITH rows AS (SELECT row_number() OVER () AS rn, * FROM applicant_train),
long AS (
  SELECT rn, ID, target, variable, coalesce(value, '') AS value
  FROM (SELECT rn, ID, target, COLUMNS('^VAR') FROM rows) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^VAR')))
),
lv AS (SELECT variable, value FROM long), facts AS (
  SELECT variable, count(*) - count(*) FILTER (WHERE value = '') AS filled,
         count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+')) AS ints,
         count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+\.[0-9]+')) AS doubles,
         count(*) FILTER (WHERE regexp_matches(value, '^[0-9]{2}[A-Z]{3}[0-9]{2}')) AS dates,
         count(*) FILTER (WHERE value IN ('true', 'false')) AS bools
  FROM lv GROUP BY variable
),
types AS (
  SELECT variable,
         CASE WHEN ints = filled THEN 'integer' WHEN ints + doubles = filled THEN 'double'
              WHEN dates = filled THEN 'date' WHEN bools = filled THEN 'boolean' ELSE 'string' END AS data_type
  FROM facts
)
SELECT ID, CAST(target AS DOUBLE) AS label,
       list(coalesce(CASE WHEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(value AS DOUBLE) END, 0.0) ORDER BY variable) AS features
FROM long JOIN types USING (variable) WHERE data_type IN ('integer', 'double')
GROUP BY rn, ID, target
