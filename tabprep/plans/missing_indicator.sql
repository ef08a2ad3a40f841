-- DEC_<name>_MISSING flag of every integer or double variable: 1 when NULL or '', else 0.
WITH lv AS (
  SELECT ID, variable, raw, coalesce(raw, '') AS value
  FROM (SELECT ID, COLUMNS('^VAR') FROM applicant_train) UNPIVOT INCLUDE NULLS (raw FOR variable IN (COLUMNS('^VAR')))
),
facts AS (
  SELECT variable, count(*) - count(*) FILTER (WHERE value = '') AS filled,
         count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+')) AS ints,
         count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+\.[0-9]+')) AS doubles
  FROM lv GROUP BY variable
),
numeric AS (SELECT variable FROM facts WHERE ints = filled OR ints + doubles = filled)
SELECT ID, 'DEC_' || variable || '_MISSING' AS "column", CASE WHEN value = '' THEN 1.0 ELSE 0.0 END AS value
FROM lv WHERE variable IN (SELECT variable FROM numeric)
