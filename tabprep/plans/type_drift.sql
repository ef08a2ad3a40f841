-- Inferred type of each variable in applicant_train and applicant_score, and whether it changed.
WITH a AS (
  SELECT variable, coalesce(value, '') AS value
  FROM (SELECT COLUMNS('^VAR') FROM applicant_train) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^VAR')))
),
b AS (
  SELECT variable, coalesce(value, '') AS value
  FROM (SELECT COLUMNS('^VAR') FROM applicant_score) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^VAR')))
),
pa AS (
  SELECT variable, count(*) - count(*) FILTER (WHERE value = '') AS filled,
         count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+')) AS ints,
         count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+\.[0-9]+')) AS doubles,
         count(*) FILTER (WHERE regexp_matches(value, '^[0-9]{2}[A-Z]{3}[0-9]{2}')) AS dates,
         count(*) FILTER (WHERE value IN ('true', 'false')) AS bools
  FROM a GROUP BY variable
),
pb AS (
  SELECT variable, count(*) - count(*) FILTER (WHERE value = '') AS filled,
         count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+')) AS ints,
         count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+\.[0-9]+')) AS doubles,
         count(*) FILTER (WHERE regexp_matches(value, '^[0-9]{2}[A-Z]{3}[0-9]{2}')) AS dates,
         count(*) FILTER (WHERE value IN ('true', 'false')) AS bools
  FROM b GROUP BY variable
),
ta AS (SELECT variable, CASE WHEN ints = filled THEN 'integer' WHEN ints + doubles = filled THEN 'double'
            WHEN dates = filled THEN 'date' WHEN bools = filled THEN 'boolean' ELSE 'string' END AS t FROM pa),
tb AS (SELECT variable, CASE WHEN ints = filled THEN 'integer' WHEN ints + doubles = filled THEN 'double'
            WHEN dates = filled THEN 'date' WHEN bools = filled THEN 'boolean' ELSE 'string' END AS t FROM pb)
SELECT coalesce(ta.variable, tb.variable) AS variable, ta.t AS train_type, tb.t AS score_type,
       ta.t IS DISTINCT FROM tb.t OR ta.t IS NULL OR tb.t IS NULL AS changed
FROM ta FULL OUTER JOIN tb ON ta.variable = tb.variable
