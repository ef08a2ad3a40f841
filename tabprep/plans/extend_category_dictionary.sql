-- Saved labels at their places, then the new applicants' other values, most frequent first, from one place further on.
WITH labels AS (
  SELECT position, variable, unnest(labels) AS value, generate_subscripts(labels, 1) - 1 AS idx, len(labels) AS n_labels
  FROM category_lists
),
counts AS (
  SELECT variable, coalesce(value, '') AS value, count(*) AS n
  FROM (SELECT COLUMNS('^VAR') FROM applicant_score) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^VAR')))
  GROUP BY ALL
),
unseen AS (
  SELECT l.position, l.variable, c.value, len(l.labels) + row_number() OVER (PARTITION BY l.position ORDER BY c.n DESC, c.value) AS idx
  FROM category_lists l JOIN counts c USING (variable)
  WHERE NOT list_contains(l.labels, c.value) AND NOT list_contains(l.labels, 'infrequent-value')
)
SELECT CAST(position AS INTEGER) AS position, variable, value, CAST(idx AS INTEGER) AS idx, FALSE AS added FROM labels
UNION ALL
SELECT CAST(position AS INTEGER), variable, value, CAST(idx AS INTEGER), TRUE FROM unseen
