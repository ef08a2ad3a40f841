-- The whole table cleaned by inferred type, as (ID, column, number, text).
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
),
vc AS (SELECT variable, value, count(*) AS n FROM lv GROUP BY variable, value),
kept AS (
  SELECT variable, value FROM (
    SELECT variable, value, row_number() OVER (PARTITION BY variable ORDER BY n DESC, value) AS r FROM vc
  ) WHERE r <= 31
),
live AS (SELECT * FROM types WHERE distinct_values >= 2),
numbers AS (
  SELECT n.ID, 'DEC_' || n.variable AS "column",
         CASE WHEN s.mx > 1000000 AND s.mx > 10 * s.second AND n.x = s.mx THEN s.second ELSE n.x END AS number,
         CAST(NULL AS VARCHAR) AS text
  FROM nums n JOIN seconds s USING (variable) JOIN live USING (variable)
),
dated AS (
  SELECT lv.ID, lv.variable, lv.value FROM lv JOIN live USING (variable) WHERE live.data_type = 'date'
),
dates AS (
  SELECT ID, 'DEC_' || variable || '_DATE_YEAR' AS "column",
         TRY_CAST(regexp_extract(value, '([0-9]{2})([A-Z]{3})([0-9]{2})(?::([0-9]{2}):([0-9]{2}):([0-9]{2}))?', 3) AS DOUBLE) AS number,
         CAST(NULL AS VARCHAR) AS text FROM dated
  UNION ALL
  SELECT ID, 'STR_' || variable || '_DATE_MONTH', NULL,
         regexp_extract(value, '([0-9]{2})([A-Z]{3})([0-9]{2})(?::([0-9]{2}):([0-9]{2}):([0-9]{2}))?', 2) FROM dated
  UNION ALL
  SELECT ID, 'DEC_' || variable || '_DATE_DAY',
         TRY_CAST(regexp_extract(value, '([0-9]{2})([A-Z]{3})([0-9]{2})(?::([0-9]{2}):([0-9]{2}):([0-9]{2}))?', 1) AS DOUBLE), NULL FROM dated
  UNION ALL
  SELECT ID, 'DEC_' || variable || '_DATE_HOUR',
         TRY_CAST(regexp_extract(value, '([0-9]{2})([A-Z]{3})([0-9]{2})(?::([0-9]{2}):([0-9]{2}):([0-9]{2}))?', 4) AS DOUBLE), NULL FROM dated
),
bools AS (
  SELECT lv.ID, 'STR_' || lv.variable AS "column", CAST(NULL AS DOUBLE) AS number,
         CASE WHEN lv.raw = 'false' THEN '0' WHEN lv.raw = 'true' THEN '1' ELSE '' END AS text
  FROM lv JOIN live USING (variable) WHERE live.data_type = 'boolean'
),
strings AS (
  SELECT lv.ID, 'STR_' || lv.variable AS "column", CAST(NULL AS DOUBLE) AS number,
         CASE WHEN live.distinct_values <= 32 OR k.value IS NOT NULL THEN lv.value ELSE 'infrequent-value' END AS text
  FROM lv JOIN live USING (variable)
  LEFT JOIN kept k ON k.variable = lv.variable AND k.value = lv.value
  WHERE live.data_type = 'string'
),
targets AS (SELECT ID, 'target' AS "column", CAST(NULL AS DOUBLE) AS number, target AS text FROM applicant_train)
SELECT * FROM numbers UNION ALL SELECT * FROM dates UNION ALL SELECT * FROM bools
UNION ALL SELECT * FROM strings UNION ALL SELECT * FROM targets
