-- Frequency rank of every value of every string variable.
WITH lv AS (
  SELECT variable, coalesce(value, '') AS value
  FROM (SELECT COLUMNS('^VAR') FROM applicant_train) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^VAR')))
), facts AS (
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
),
vc AS (SELECT variable, value, CAST(count(*) AS BIGINT) AS n FROM lv WHERE variable IN (SELECT variable FROM types WHERE data_type = 'string') GROUP BY variable, value)
SELECT variable, value, CAST(row_number() OVER (PARTITION BY variable ORDER BY n DESC, value) - 1 AS INTEGER) AS idx, n FROM vc
