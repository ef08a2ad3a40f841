-- Index of every new applicant's value under every saved category list.
WITH rows AS (SELECT row_number() OVER () AS rn, * FROM applicant_score),
long AS (
  SELECT rn, ID, variable, value
  FROM (SELECT rn, ID, COLUMNS('^VAR') FROM rows) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^VAR')))
),
applied AS (
  SELECT r.rn, r.ID, l.position, l.variable, coalesce(u.value, '') AS value, l.labels
  FROM rows r CROSS JOIN category_lists l
  LEFT JOIN long u ON u.rn = r.rn AND u.variable = l.variable
),
indexed AS (
  SELECT *, list_position(labels, value) AS place,
         CASE WHEN list_position(labels, 'infrequent-value') IS NOT NULL THEN list_position(labels, 'infrequent-value') - 1
              ELSE len(labels) END AS fallback
  FROM applied
)
SELECT ID, position, variable, value, CAST(coalesce(place - 1, fallback) AS DOUBLE) AS idx FROM indexed
