-- First shifts against other shifts over the four complete weeks before the run date.
WITH as_of AS (SELECT CAST(max(check_in) AS DATE) + 1 AS d FROM shifts),
rng AS (
  SELECT CAST(date_trunc('week', d) AS TIMESTAMP) - INTERVAL 28 DAY AS lo,
         CAST(date_trunc('week', d) AS TIMESTAMP) AS hi
  FROM as_of
),
f AS (SELECT shift_id, min(created_at) AS first_offer FROM assignments GROUP BY shift_id),
s AS (
  SELECT CASE WHEN sh.is_first THEN 'first' ELSE 'other' END AS segment, sh.worker_id,
         sh.assigns, sh.accepts, sh.deliveries,
         CASE WHEN f.first_offer IS NOT NULL
              THEN CAST(date_diff('minute', date_trunc('minute', sh.check_in),
                                  date_trunc('minute', f.first_offer)) AS DOUBLE) END AS wait
  FROM shifts sh LEFT JOIN f ON sh.shift_id = f.shift_id, rng
  WHERE sh.check_in >= rng.lo AND sh.check_in < rng.hi
)
SELECT segment, count(*) AS shifts, count(DISTINCT worker_id) AS workers,
       avg(CAST(assigns > 0 AS DOUBLE)) AS assigned_share,
       avg(CAST(accepts > 0 AS DOUBLE)) AS accepted_share,
       avg(CAST(deliveries > 0 AS DOUBLE)) AS completed_share,
       avg(wait) AS mean_wait, quantile_cont(wait, 0.5) AS median_wait,
       quantile_cont(wait, 0.9) AS p90_wait
FROM s GROUP BY segment
