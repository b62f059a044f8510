-- Count, mean, sample std, min, interpolated quartiles and max of each panel measure.
WITH p AS @include(market_month_panel),
l AS (
  UNPIVOT (SELECT CAST(applicants AS DOUBLE) AS applicants, CAST(deliveries AS DOUBLE) AS deliveries,
                  CAST(active_workers AS DOUBLE) AS active_workers, spend,
                  CAST(population AS DOUBLE) AS population, yoy_applicants, yoy_spend FROM p)
  ON applicants, deliveries, active_workers, spend, population, yoy_applicants, yoy_spend
  INTO NAME "column" VALUE v
)
SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM l GROUP BY "column"
