-- New applicants' values that do not match the type saved for their variable, or else inferred from the training table.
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
stored AS (
  SELECT variable, data_type FROM (
    SELECT variable, data_type, row_number() OVER (PARTITION BY variable ORDER BY saved_at DESC, data_type) AS r
    FROM type_catalog WHERE dataset_key = 'applicant_train:1.0:0'
  ) WHERE r = 1
),
known AS (
  SELECT t.variable, coalesce(s.data_type, t.data_type) AS data_type FROM types t LEFT JOIN stored s USING (variable)
),
arrived AS (
  SELECT variable, coalesce(value, '') AS value
  FROM (SELECT COLUMNS('^VAR') FROM applicant_score) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^VAR')))
)
SELECT variable, data_type, count(*) AS rows,
       count(*) FILTER (WHERE value <> '' AND NOT CASE
         WHEN data_type IN ('integer', 'long') THEN regexp_full_match(value, '-?[0-9]+')
         WHEN data_type = 'double' THEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')
         WHEN data_type = 'date' THEN regexp_matches(value, '^[0-9]{2}[A-Z]{3}[0-9]{2}')
         WHEN data_type = 'boolean' THEN value IN ('true', 'false')
         ELSE TRUE END) AS misfits
FROM arrived JOIN known USING (variable)
GROUP BY variable, data_type
