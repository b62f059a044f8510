-- Distinct applicants per local day over the Monday-to-Sunday week before the run date.
WITH as_of AS (SELECT max(applied_date) + 1 AS d FROM applicants),
rng AS (
  SELECT CAST(date_trunc('week', d) AS DATE) - 7 AS lo,
         CAST(date_trunc('week', d) AS DATE) - 1 AS hi
  FROM as_of
),
days AS (
  SELECT CAST(timezone('America/Los_Angeles', timezone('UTC', applied_at)) AS DATE) AS day,
         applicant_id
  FROM applicants
),
c AS (
  SELECT day, count(DISTINCT applicant_id) AS applicants
  FROM days, rng WHERE day BETWEEN rng.lo AND rng.hi GROUP BY day
)
SELECT day, strftime(day, '%a') AS day_name, applicants,
       CAST(sum(applicants) OVER (ORDER BY day) AS BIGINT) AS running_total,
       applicants - avg(applicants) OVER () AS gap_to_mean,
       applicants = max(applicants) OVER () AS is_best,
       applicants = min(applicants) OVER () AS is_worst
FROM c
