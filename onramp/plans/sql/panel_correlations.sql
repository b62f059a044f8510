-- Pearson correlation of every ordered pair of panel measures.
WITH p AS @include(market_month_panel),
l AS (
  SELECT row_number() OVER () AS r, CAST(applicants AS DOUBLE) AS applicants,
         CAST(deliveries AS DOUBLE) AS deliveries, CAST(active_workers AS DOUBLE) AS active_workers,
         spend, CAST(population AS DOUBLE) AS population, yoy_applicants, yoy_spend
  FROM p
),
u AS (
  UNPIVOT l ON applicants, deliveries, active_workers, spend, population, yoy_applicants, yoy_spend
  INTO NAME c VALUE v
)
SELECT x.c AS a, y.c AS b,
       CASE WHEN isnan(corr(x.v, y.v)) THEN NULL ELSE corr(x.v, y.v) END AS corr
FROM u x JOIN u y ON x.r = y.r
GROUP BY x.c, y.c
