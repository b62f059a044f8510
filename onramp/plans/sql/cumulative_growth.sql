-- Sign-ups and first jobs per market and month over a dense grid, with running totals.
WITH months AS (
  SELECT CAST(unnest(generate_series(
           CAST(date_trunc('month', min(applied_date)) AS DATE),
           CAST(date_trunc('month', max(applied_date)) AS DATE), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM applicants
), grid AS (
  SELECT m.market_id, months.month FROM (SELECT DISTINCT market_id FROM applicants) m, months
), s AS (
  SELECT market_id, CAST(date_trunc('month', applied_date) AS DATE) AS month,
         count(DISTINCT applicant_id) AS n FROM applicants GROUP BY 1, 2
), f AS (
  SELECT market_id, CAST(date_trunc('month', first_job_date) AS DATE) AS month,
         count(DISTINCT applicant_id) AS n FROM applicants
  WHERE first_job_date IS NOT NULL GROUP BY 1, 2
), j AS (
  SELECT g.market_id, g.month, coalesce(s.n, 0) AS signups, coalesce(f.n, 0) AS first_jobs
  FROM grid g LEFT JOIN s ON g.market_id = s.market_id AND g.month = s.month
  LEFT JOIN f ON g.market_id = f.market_id AND g.month = f.month
)
SELECT market_id, month, signups, first_jobs,
       sum(signups) OVER (PARTITION BY market_id ORDER BY month) AS cum_signups,
       sum(first_jobs) OVER (PARTITION BY market_id ORDER BY month) AS cum_first_jobs
FROM j
