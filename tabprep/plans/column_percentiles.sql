-- Tile values without interpolation: smallest number whose running count reaches the tile.
WITH lv AS (
  SELECT variable, coalesce(value, '') AS value
  FROM (SELECT COLUMNS('^VAR') FROM applicant_train) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('^VAR')))
), hist AS (
  SELECT variable, TRY_CAST(value AS DOUBLE) AS x, CAST(count(*) AS BIGINT) AS n
  FROM lv WHERE regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')
  GROUP BY variable, x
),
c AS (SELECT variable, x,
             sum(n) OVER (PARTITION BY variable ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(n) OVER (PARTITION BY variable) AS total
      FROM hist),
t AS (SELECT unnest([0, 5, 25, 50, 75, 95, 100]) AS tile)
SELECT variable, CAST(tile AS INTEGER) AS tile, min(x) AS value
FROM c, t WHERE cum * 100 >= tile * total GROUP BY variable, tile
