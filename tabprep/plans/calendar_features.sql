-- Calendar date, ISO weekday and ISO week of every date variable.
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
d AS (
  SELECT lv.ID, lv.variable,
         TRY_CAST(regexp_extract(lv.value, '^([0-9]{2})([A-Z]{3})([0-9]{2})', 1) AS INTEGER) AS dd,
         CASE regexp_extract(lv.value, '^([0-9]{2})([A-Z]{3})([0-9]{2})', 2)
              WHEN 'JAN' THEN 1 WHEN 'FEB' THEN 2 WHEN 'MAR' THEN 3 WHEN 'APR' THEN 4 WHEN 'MAY' THEN 5 WHEN 'JUN' THEN 6
              WHEN 'JUL' THEN 7 WHEN 'AUG' THEN 8 WHEN 'SEP' THEN 9 WHEN 'OCT' THEN 10 WHEN 'NOV' THEN 11 WHEN 'DEC' THEN 12 END AS mm,
         TRY_CAST(regexp_extract(lv.value, '^([0-9]{2})([A-Z]{3})([0-9]{2})', 3) AS INTEGER) AS yy
  FROM lv JOIN types USING (variable) WHERE types.data_type = 'date'
),
c AS (
  SELECT ID, variable, mm,
         CASE WHEN mm IS NOT NULL AND dd BETWEEN 1 AND 31
              THEN CAST(make_date(CASE WHEN yy >= 69 THEN 1900 + yy ELSE 2000 + yy END, mm, 1) + to_days(dd - 1) AS DATE) END AS cand
  FROM d
),
v AS (SELECT ID, variable, CASE WHEN month(cand) = mm THEN cand END AS date FROM c)
SELECT ID, variable, date, CAST(isodow(date) AS DOUBLE) AS weekday, CAST(weekofyear(date) AS DOUBLE) AS week FROM v
