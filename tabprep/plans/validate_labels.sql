-- Training rows whose target is missing, not a number, or not 0 or 1.
SELECT ID, target, reason FROM (
  SELECT ID, target,
         CASE WHEN target IS NULL OR target = '' THEN 'missing'
              WHEN NOT regexp_full_match(target, '-?[0-9]+(\.[0-9]+)?') THEN 'not_a_number'
              WHEN TRY_CAST(target AS DOUBLE) NOT IN (0, 1) THEN 'not_binary' END AS reason
  FROM applicant_train
) WHERE reason IS NOT NULL
