-- STR_ value of every string variable, keeping the 31 most frequent values of variables with over 32.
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
),
vc AS (SELECT variable, value, count(*) AS n FROM lv GROUP BY variable, value),
kept AS (
  SELECT variable, value FROM (
    SELECT variable, value, row_number() OVER (PARTITION BY variable ORDER BY n DESC, value) AS r FROM vc
  ) WHERE r <= 31
)
SELECT lv.ID, 'STR_' || lv.variable AS "column",
       CASE WHEN t.distinct_values <= 32 OR k.value IS NOT NULL THEN lv.value ELSE 'infrequent-value' END AS value
FROM lv JOIN types t USING (variable)
LEFT JOIN kept k ON k.variable = lv.variable AND k.value = lv.value
WHERE t.data_type = 'string'
