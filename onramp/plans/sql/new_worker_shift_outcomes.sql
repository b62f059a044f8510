-- New (applied in the shift's week) against tenured workers' shift outcomes.
WITH applied AS (
  SELECT DISTINCT worker_id, CAST(date_trunc('week', applied_date) AS DATE) AS week
  FROM applicants WHERE worker_id IS NOT NULL
), s AS (
  SELECT s.worker_id, CAST(date_trunc('week', s.check_in) AS DATE) AS week,
         s.assigns, s.accepts, s.deliveries
  FROM shifts s
), seg AS (
  SELECT s.*, CASE WHEN a.worker_id IS NOT NULL THEN 'new' ELSE 'tenured' END AS segment
  FROM s LEFT JOIN applied a ON s.worker_id = a.worker_id AND s.week = a.week
), w AS (
  SELECT week, segment, worker_id, count(*) AS shifts, avg(assigns) AS a, avg(accepts) AS c,
         avg(deliveries) AS d, avg(CASE WHEN deliveries > 0 THEN 1.0 ELSE 0.0 END) AS done
  FROM seg GROUP BY 1, 2, 3
)
SELECT week, segment, count(*) AS workers, avg(shifts) AS shifts_per_worker,
       avg(a) AS assigns_per_shift, avg(c) AS accepts_per_shift,
       avg(d) AS deliveries_per_shift, avg(done) AS completed_share
FROM w GROUP BY 1, 2
