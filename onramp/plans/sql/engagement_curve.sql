-- Tenure-week hours curve over a zero-filled worker x week grid, for workers whose
-- first shift is at least 52 weeks before the last check-in.
WITH f AS (SELECT worker_id, min(check_in) AS first_in FROM shifts GROUP BY worker_id),
e AS (
  SELECT worker_id, CAST(date_trunc('week', first_in) AS DATE) AS start
  FROM f, (SELECT max(check_in) AS last_in FROM shifts) l
  WHERE f.first_in <= l.last_in - INTERVAL 364 DAY
),
h AS (
  SELECT s.worker_id,
         CAST((CAST(date_trunc('week', s.check_in) AS DATE) - e.start) / 7 AS INTEGER) AS w,
         sum(s.shift_seconds) / 3600.0 AS hours
  FROM shifts s JOIN e ON s.worker_id = e.worker_id
  GROUP BY 1, 2
),
grid AS (
  SELECT worker_id, CAST(unnest(range(0, 53)) AS INTEGER) AS w FROM e
),
g AS (
  SELECT grid.worker_id, grid.w, coalesce(h.hours, 0.0) AS hours
  FROM grid LEFT JOIN h ON h.worker_id = grid.worker_id AND h.w = grid.w
),
c AS (
  SELECT *, sum(hours) OVER (PARTITION BY worker_id ORDER BY w) AS cum,
         row_number() OVER (PARTITION BY w ORDER BY hours) AS rn,
         count(*) OVER (PARTITION BY w) AS n
  FROM g
),
a AS (
  SELECT w, count(*) AS workers, avg(CAST(hours > 0 AS DOUBLE)) AS retained,
         avg(cum) AS cum_hours, sum(hours) AS total, count(*) FILTER (WHERE hours > 0) AS active,
         min(hours) FILTER (WHERE rn >= ceil(0.25 * n)) AS p25,
         min(hours) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
         min(hours) FILTER (WHERE rn >= ceil(0.75 * n)) AS p75
  FROM c GROUP BY w
)
SELECT w, workers, retained, cum_hours,
       cum_hours / nullif(max(CASE WHEN w = 52 THEN cum_hours END) OVER (), 0) AS share_of_total,
       p25, p50, p75, CASE WHEN active = 0 THEN NULL ELSE total / active END AS hours_per_active
FROM a
