-- Share of weekly applicant cohorts landing h weeks later, mean over cohorts.
WITH a AS (
  SELECT market_id, CAST(date_trunc('week', applied_date) AS DATE) AS cohort,
         CAST(date_trunc('week', first_job_date) AS DATE) AS job_week
  FROM applicants
), sizes AS (
  SELECT market_id, cohort, count(*) AS size FROM a GROUP BY 1, 2
  UNION ALL
  SELECT 0, cohort, count(*) FROM a GROUP BY 2
), landed AS (
  SELECT market_id, cohort, CAST((job_week - cohort) / 7 AS INTEGER) AS h, count(*) AS n
  FROM a WHERE job_week IS NOT NULL AND job_week >= cohort
    AND (job_week - cohort) / 7 <= 52 GROUP BY 1, 2, 3
  UNION ALL
  SELECT 0, cohort, CAST((job_week - cohort) / 7 AS INTEGER), count(*)
  FROM a WHERE job_week IS NOT NULL AND job_week >= cohort
    AND (job_week - cohort) / 7 <= 52 GROUP BY 2, 3
)
SELECT l.market_id, l.h, avg(l.n / s.size) AS landing, count(*) AS cohorts
FROM landed l JOIN sizes s ON l.market_id = s.market_id AND l.cohort = s.cohort
GROUP BY 1, 2
