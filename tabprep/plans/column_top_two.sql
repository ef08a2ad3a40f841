-- Largest and second-largest distinct number per variable.
WITH lv AS (
  SELECT variable, coalesce(value, '') AS value
  FROM (SELECT COLUMNS('^VAR') FROM applicant_train) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^VAR')))
), hist AS (
  SELECT variable, TRY_CAST(value AS DOUBLE) AS x, CAST(count(*) AS BIGINT) AS n
  FROM lv WHERE regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')
  GROUP BY variable, x
),
m AS (SELECT variable, max(x) AS mx FROM hist GROUP BY variable)
SELECT m.variable, m.mx AS max, coalesce(max(h.x) FILTER (WHERE h.x < m.mx), m.mx) AS second
FROM m JOIN hist h ON h.variable = m.variable GROUP BY m.variable, m.mx
