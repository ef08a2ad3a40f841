-- VAR_0011 read as numbers with the text 'null' treated as missing.
SELECT ID,
       CASE WHEN VAR_0011 = 'null' THEN NULL
            WHEN regexp_full_match(VAR_0011, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(VAR_0011 AS DOUBLE) END AS DEC_VAR_0011
FROM applicant_train
