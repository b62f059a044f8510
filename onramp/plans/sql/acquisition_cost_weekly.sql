-- Weekly paid and other spend over applicants per market; market 0 pools all.
WITH s AS (
  SELECT market_id, CAST(date_trunc('week', spend_date) AS DATE) AS week,
         sum(CASE WHEN lower(trim(channel)) IN ('paid search', 'paid social', 'display',
                                                'affiliate', 'job boards') THEN amount ELSE 0 END) AS paid,
         sum(CASE WHEN lower(trim(channel)) IN ('paid search', 'paid social', 'display',
                                                'affiliate', 'job boards') THEN 0 ELSE amount END) AS other
  FROM spend GROUP BY 1, 2
), a AS (
  SELECT market_id, CAST(date_trunc('week', applied_date) AS DATE) AS week,
         count(DISTINCT applicant_id) AS applicants
  FROM applicants GROUP BY 1, 2
), m AS (
  SELECT coalesce(s.market_id, a.market_id) AS market_id, coalesce(s.week, a.week) AS week,
         coalesce(s.paid, 0) AS paid, coalesce(s.other, 0) AS other,
         coalesce(a.applicants, 0) AS applicants
  FROM s FULL JOIN a ON s.market_id = a.market_id AND s.week = a.week
), u AS (
  SELECT market_id, week, paid, other, applicants FROM m WHERE market_id <> 0
  UNION ALL
  SELECT 0, week, sum(paid), sum(other), sum(applicants) FROM m GROUP BY week
)
SELECT market_id, week, CAST(paid AS DECIMAL(28, 2)) AS paid_spend,
       CAST(other AS DECIMAL(28, 2)) AS other_spend, CAST(applicants AS BIGINT) AS applicants,
       applicants * 0.7 AS incremental_applicants,
       CAST(paid AS DOUBLE) / nullif(applicants * 0.7, 0) AS cpa
FROM u
