-- The table without variables of under two distinct values, as (ID, column, value).
WITH everything AS (
  SELECT ID, "column", value
  FROM (SELECT * EXCLUDE (ID), ID FROM applicant_train)
  UNPIVOT INCLUDE NULLS (value FOR "column" IN (COLUMNS(* EXCLUDE (ID))))
),
few AS (
  SELECT "column" FROM everything WHERE starts_with("column", 'VAR')
  GROUP BY "column" HAVING count(DISTINCT coalesce(value, '')) < 2
)
SELECT ID, "column", value FROM everything WHERE "column" NOT IN (SELECT "column" FROM few)
