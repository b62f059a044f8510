-- Mean weekly spend, applicants, new workers, active workers and hours per quarter;
-- market 0 recounts over all markets.
WITH sp AS (
  SELECT market_id AS m, CAST(date_trunc('week', spend_date) AS DATE) AS week, amount FROM spend
  UNION ALL
  SELECT 0, CAST(date_trunc('week', spend_date) AS DATE), amount FROM spend WHERE market_id <> 0
),
spw AS (SELECT m, week, CAST(sum(amount) AS DOUBLE) AS spend FROM sp GROUP BY m, week),
ap AS (
  SELECT market_id AS m, applicant_id, applied_date, first_job_date FROM applicants
  UNION ALL SELECT 0, applicant_id, applied_date, first_job_date FROM applicants
),
apw AS (
  SELECT m, CAST(date_trunc('week', applied_date) AS DATE) AS week,
         CAST(count(DISTINCT applicant_id) AS DOUBLE) AS applicants
  FROM ap GROUP BY ALL
),
nw AS (
  SELECT m, CAST(date_trunc('week', first_job_date) AS DATE) AS week,
         CAST(count(*) AS DOUBLE) AS new_workers
  FROM ap WHERE first_job_date IS NOT NULL GROUP BY ALL
),
sh AS (
  SELECT market_id AS m, worker_id, check_in, shift_seconds FROM shifts
  UNION ALL SELECT 0, worker_id, check_in, shift_seconds FROM shifts
),
shw AS (
  SELECT m, CAST(date_trunc('week', check_in) AS DATE) AS week,
         CAST(count(DISTINCT worker_id) AS DOUBLE) AS wad, sum(shift_seconds) / 3600.0 AS hours
  FROM sh GROUP BY ALL
),
keys AS (
  SELECT m, week FROM spw UNION SELECT m, week FROM apw UNION SELECT m, week FROM nw
  UNION SELECT m, week FROM shw
),
span AS (SELECT min(week) AS lo, max(week) AS hi FROM keys),
grid AS (
  SELECT k.m, CAST(w.week AS DATE) AS week
  FROM (SELECT DISTINCT m FROM keys) k,
       (SELECT unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS week FROM span) w
),
g AS (
  SELECT grid.m, grid.week,
         coalesce(spw.spend, 0.0) AS spend, coalesce(apw.applicants, 0.0) AS applicants,
         coalesce(nw.new_workers, 0.0) AS new_workers, coalesce(shw.wad, 0.0) AS wad,
         coalesce(shw.hours, 0.0) AS hours
  FROM grid
  LEFT JOIN spw ON spw.m = grid.m AND spw.week = grid.week
  LEFT JOIN apw ON apw.m = grid.m AND apw.week = grid.week
  LEFT JOIN nw ON nw.m = grid.m AND nw.week = grid.week
  LEFT JOIN shw ON shw.m = grid.m AND shw.week = grid.week
)
SELECT CAST(m AS INTEGER) AS market_id, CAST(date_trunc('quarter', week) AS DATE) AS quarter,
       count(*) AS weeks, avg(spend) AS spend, avg(applicants) AS applicants,
       avg(new_workers) AS new_workers, avg(wad) AS wad, avg(hours) AS hours
FROM g GROUP BY ALL
