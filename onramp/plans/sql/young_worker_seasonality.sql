-- Young (18-24) workers' weekly share of workers and hours, averaged per year,
-- season (July-August weeks are summer) and market.
WITH ages AS (
  SELECT worker_id, arg_min(age, applicant_id) AS age
  FROM applicants WHERE worker_id IS NOT NULL GROUP BY worker_id
),
s AS (
  SELECT sh.worker_id, sh.market_id, CAST(date_trunc('week', sh.check_in) AS DATE) AS week,
         sh.shift_seconds / 3600.0 AS hours, coalesce(a.age BETWEEN 18 AND 24, false) AS young
  FROM shifts sh LEFT JOIN ages a ON sh.worker_id = a.worker_id
  WHERE sh.check_out IS NOT NULL AND sh.check_out > sh.check_in
),
w AS (
  SELECT market_id, week,
         count(DISTINCT worker_id) FILTER (WHERE young) AS young_workers,
         count(DISTINCT worker_id) AS workers,
         sum(hours) FILTER (WHERE young) AS young_hours, sum(hours) AS hours
  FROM s GROUP BY market_id, week
),
x AS (
  SELECT *,
         CASE WHEN workers = 0 THEN 0.0 ELSE young_workers / workers END AS worker_share,
         CASE WHEN hours = 0 THEN 0.0 ELSE young_hours / hours END AS hours_share,
         CASE WHEN young_workers = 0 THEN NULL ELSE young_hours / young_workers END
           AS hours_per_young_worker
  FROM w
)
SELECT year(week) AS year,
       CASE WHEN month(week) IN (7, 8) THEN 'summer' ELSE 'not_summer' END AS season,
       market_id, count(*) AS weeks, avg(young_workers) AS young_workers, avg(workers) AS workers,
       avg(worker_share) AS worker_share, avg(young_hours) AS young_hours, avg(hours) AS hours,
       avg(hours_share) AS hours_share, avg(hours_per_young_worker) AS hours_per_young_worker
FROM x GROUP BY ALL
