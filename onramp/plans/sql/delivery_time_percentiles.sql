-- Exact percentiles of delivery duration and lateness in minutes, per market and overall (0).
WITH c AS (
  SELECT * FROM deliveries
  WHERE is_valid AND NOT is_pickup
    AND coalesce(fulfillment, '') NOT IN ('virtual', 'shipping', 'merchant_fleet')
),
v AS (
  SELECT market_id, 'duration' AS measure,
         date_diff('microsecond', created_at, delivered_at) / 60e6 AS minutes FROM c
  UNION ALL
  SELECT market_id, 'lateness', date_diff('microsecond', quoted_at, delivered_at) / 60e6 FROM c
),
g AS (SELECT * FROM v UNION ALL SELECT 0, measure, minutes FROM v)
SELECT market_id, measure, count(minutes) AS n,
       quantile_cont(minutes, 0.25) AS p25, quantile_cont(minutes, 0.5) AS p50,
       quantile_cont(minutes, 0.75) AS p75, quantile_cont(minutes, 0.9) AS p90
FROM g WHERE minutes IS NOT NULL
GROUP BY market_id, measure
