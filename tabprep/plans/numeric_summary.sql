-- Counts, moments, extremes, 5th and 95th tiles and sentinel flag per numeric variable.
WITH lv AS (
  SELECT variable, coalesce(value, '') AS value
  FROM (SELECT COLUMNS('^VAR') FROM applicant_train) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^VAR')))
),
rows_per AS (SELECT variable, CAST(count(*) AS BIGINT) AS rows FROM lv GROUP BY variable),
nums AS (SELECT variable, TRY_CAST(value AS DOUBLE) AS x FROM lv WHERE regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')),
basic AS (SELECT variable, CAST(count(*) AS BIGINT) AS numbers, avg(x) AS mean, stddev_pop(x) AS stddev,
                 min(x) AS mn, max(x) AS mx FROM nums GROUP BY variable),
hist AS (SELECT variable, x, count(*) AS n FROM nums GROUP BY variable, x),
c AS (SELECT variable, x,
             sum(n) OVER (PARTITION BY variable ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(n) OVER (PARTITION BY variable) AS total FROM hist),
tiles AS (SELECT variable, min(x) FILTER (WHERE cum * 100 >= 5 * total) AS p5,
                 min(x) FILTER (WHERE cum * 100 >= 95 * total) AS p95 FROM c GROUP BY variable),
sec AS (SELECT h.variable, coalesce(max(h.x) FILTER (WHERE h.x < b.mx), b.mx) AS second
        FROM hist h JOIN basic b ON h.variable = b.variable GROUP BY h.variable, b.mx)
SELECT b.variable, r.rows, b.numbers, b.mean, b.stddev, b.mn AS min, b.mx AS max, s.second, t.p5, t.p95,
       b.mx > 1000000 AND b.mx > 10 * s.second AS flagged
FROM basic b JOIN rows_per r USING (variable) JOIN sec s USING (variable) JOIN tiles t USING (variable)
