-- What each channel's applicants worked within 26 weeks of applying, and what that cost.
WITH last AS (SELECT CAST(date_trunc('week', max(check_in)) AS DATE) AS w FROM shifts),
a AS (
  SELECT *, lower(trim(channel)) AS ch, CAST(date_trunc('week', applied_date) AS DATE) AS w0
  FROM applicants WHERE date_trunc('week', applied_date) + INTERVAL 182 DAY <= (SELECT w FROM last)
),
sp AS (
  SELECT *, lower(trim(channel)) AS ch
  FROM spend WHERE date_trunc('week', spend_date) + INTERVAL 182 DAY <= (SELECT w FROM last)
),
wk AS (
  SELECT a.applicant_id, a.market_id, a.ch, date_trunc('week', s.check_in) AS w, sum(shift_seconds) AS seconds
  FROM a JOIN shifts s ON s.worker_id = a.worker_id
   AND s.check_in >= a.w0 AND s.check_in < a.w0 + INTERVAL 182 DAY
  GROUP BY ALL
),
f AS (
  SELECT market_id, ch, amount, NULL AS applicant_id, 0 AS started, 0 AS active_weeks, 0 AS seconds FROM sp
  UNION ALL
  SELECT market_id, ch, 0, applicant_id,
         CASE WHEN first_job_date >= w0 AND first_job_date < w0 + INTERVAL 182 DAY THEN 1 ELSE 0 END, 0, 0 FROM a
  UNION ALL
  SELECT market_id, ch, 0, NULL, 0, 1, coalesce(seconds, 0) FROM wk
),
g AS (SELECT * FROM f WHERE market_id <> 0 UNION ALL SELECT * REPLACE (0 AS market_id) FROM f),
r AS (
  SELECT market_id, ch AS channel, sum(amount) AS spend, count(DISTINCT applicant_id) AS applicants,
         sum(started) AS new_workers, sum(active_weeks) AS active_weeks, sum(seconds) / 3600 AS hours
  FROM g GROUP BY ALL
)
SELECT market_id, channel, spend, applicants, new_workers, active_weeks, hours,
       spend / nullif(applicants, 0) AS cost_per_applicant, spend / nullif(new_workers, 0) AS cost_per_worker,
       spend / nullif(hours, 0) AS cost_per_hour
FROM r
