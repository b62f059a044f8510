-- Landing curve with weeks 0-12 from the last 26 weeks' cohorts and weeks 13-52
-- from cohorts 53 to 104 weeks before the run date's Monday.
WITH mon AS (
  SELECT CAST(date_trunc('week', max(applied_date) + 1) AS DATE) AS m FROM applicants
),
a AS (
  SELECT market_id, CAST(date_trunc('week', applied_date) AS DATE) AS cohort,
         CAST(date_trunc('week', first_job_date) AS DATE) AS job_week
  FROM applicants
), sizes AS (
  SELECT market_id, cohort, count(*) AS size FROM a GROUP BY 1, 2
  UNION ALL SELECT 0, cohort, count(*) FROM a GROUP BY 2
), landed AS (
  SELECT market_id, cohort, CAST((job_week - cohort) / 7 AS INTEGER) AS h, count(*) AS n
  FROM a WHERE job_week >= cohort AND (job_week - cohort) / 7 <= 52 GROUP BY 1, 2, 3
  UNION ALL
  SELECT 0, cohort, CAST((job_week - cohort) / 7 AS INTEGER), count(*)
  FROM a WHERE job_week >= cohort AND (job_week - cohort) / 7 <= 52 GROUP BY 2, 3
), r AS (
  SELECT l.market_id, l.cohort, l.h, l.n / s.size AS rate
  FROM landed l JOIN sizes s ON l.market_id = s.market_id AND l.cohort = s.cohort
)
SELECT CAST(market_id AS INTEGER) AS market_id, h,
       CASE WHEN h <= 12 THEN 'recent' ELSE 'mature' END AS source,
       avg(rate) AS landing, count(*) AS cohorts
FROM r, mon
WHERE (h <= 12 AND cohort >= mon.m - 26 * 7 AND cohort < mon.m)
   OR (h > 12 AND cohort >= mon.m - 104 * 7 AND cohort <= mon.m - 53 * 7)
GROUP BY 1, 2, 3
