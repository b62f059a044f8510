-- Weekly spend, applicants and cost per applicant of each channel and market.
WITH s AS (
  SELECT CAST(date_trunc('week', spend_date) AS DATE) AS week, market_id, lower(trim(channel)) AS channel,
         sum(amount) AS spend
  FROM spend GROUP BY ALL
),
a AS (
  SELECT CAST(date_trunc('week', applied_date) AS DATE) AS week, market_id, lower(trim(channel)) AS channel,
         count(DISTINCT applicant_id) AS applicants
  FROM applicants GROUP BY ALL
)
SELECT week, CAST(market_id AS INTEGER) AS market_id, channel,
       CAST(coalesce(spend, 0) AS DECIMAL(28, 2)) AS spend, coalesce(applicants, 0) AS applicants,
       CAST(coalesce(spend, 0) AS DOUBLE) / nullif(coalesce(applicants, 0), 0) AS cpa
FROM s FULL JOIN a USING (week, market_id, channel)
