-- IDs sent more than once: copies, distinct whole rows and the columns that differ between copies.
WITH copies AS (SELECT ID, CAST(count(*) AS BIGINT) AS copies FROM applicant_train GROUP BY ID HAVING count(*) >= 2),
versions AS (SELECT ID, CAST(count(*) AS BIGINT) AS versions FROM (SELECT DISTINCT * FROM applicant_train) GROUP BY ID),
long AS (
  SELECT ID, "column", value
  FROM (SELECT * FROM applicant_train WHERE ID IN (SELECT ID FROM copies))
  UNPIVOT INCLUDE NULLS (value FOR "column" IN (COLUMNS(* EXCLUDE (ID))))
),
per_column AS (
  SELECT ID, "column",
         count(DISTINCT value) > 1 OR (count(value) > 0 AND count(value) < count(*)) AS differs
  FROM long GROUP BY ID, "column"
),
names AS (SELECT ID, list_sort(list("column")) AS differing_columns FROM per_column WHERE differs GROUP BY ID)
SELECT c.ID, c.copies, v.versions, coalesce(n.differing_columns, []::VARCHAR[]) AS differing_columns
FROM copies c JOIN versions v USING (ID) LEFT JOIN names n USING (ID)
