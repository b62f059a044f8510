-- Each age band's share of active workers, hours and deliveries by week and hour of day.
WITH ages AS (
  SELECT worker_id, arg_min(age, applicant_id) AS age
  FROM applicants WHERE worker_id IS NOT NULL GROUP BY worker_id
),
s AS (
  SELECT sh.worker_id, sh.check_in, sh.shift_seconds, sh.deliveries,
         CASE WHEN a.age BETWEEN 18 AND 24 THEN '18-24' WHEN a.age BETWEEN 25 AND 34 THEN '25-34'
              WHEN a.age BETWEEN 35 AND 44 THEN '35-44' WHEN a.age >= 45 THEN '45+'
              ELSE 'unknown' END AS band
  FROM shifts sh LEFT JOIN ages a ON sh.worker_id = a.worker_id
),
x AS (
  SELECT 'week' AS slice, strftime(date_trunc('week', check_in), '%Y-%m-%d') AS period, * FROM s
  UNION ALL
  SELECT 'hour', CAST(hour(check_in) AS VARCHAR), * FROM s
),
g AS (
  SELECT slice, period, band, count(DISTINCT worker_id) AS workers,
         sum(shift_seconds) / 3600.0 AS hours, CAST(sum(deliveries) AS BIGINT) AS deliveries
  FROM x GROUP BY slice, period, band
)
SELECT slice, period, band, workers, hours, deliveries,
       workers / nullif(sum(workers) OVER w, 0) AS workers_share,
       hours / nullif(sum(hours) OVER w, 0) AS hours_share,
       deliveries / nullif(sum(deliveries) OVER w, 0) AS deliveries_share
FROM g
WINDOW w AS (PARTITION BY slice, period)
