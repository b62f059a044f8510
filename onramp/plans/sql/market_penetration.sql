-- Cumulative applicants and active workers over population at the last application month.
WITH snap AS (
  SELECT CAST(date_trunc('month', max(applied_date)) AS DATE) AS s,
         last_day(max(applied_date)) AS e
  FROM applicants
),
cum AS (
  SELECT market_id, count(DISTINCT applicant_id) AS cumulative,
         count(DISTINCT applicant_id) FILTER (WHERE age BETWEEN 18 AND 24) AS young
  FROM applicants, snap WHERE applied_date <= snap.e GROUP BY market_id
),
act AS (
  SELECT market_id, count(DISTINCT worker_id) AS active
  FROM deliveries, snap
  WHERE is_valid AND CAST(date_trunc('month', active_date) AS DATE) = snap.s
  GROUP BY market_id
),
m AS (
  SELECT k.market_id, k.age18plus, k.age18_24,
         CAST(coalesce(c.cumulative, 0) AS BIGINT) AS cumulative,
         CAST(coalesce(c.young, 0) AS BIGINT) AS young,
         CAST(coalesce(a.active, 0) AS BIGINT) AS active
  FROM markets k LEFT JOIN cum c USING (market_id) LEFT JOIN act a USING (market_id)
),
b AS (
  SELECT * FROM m
  UNION ALL
  SELECT 0, sum(age18plus), sum(age18_24), sum(cumulative), sum(young), sum(active) FROM m
)
SELECT CAST(market_id AS INTEGER) AS market_id, CAST(cumulative AS BIGINT) AS cumulative,
       CAST(young AS BIGINT) AS young, CAST(active AS BIGINT) AS active,
       CASE WHEN age18plus = 0 THEN NULL ELSE least(cumulative / age18plus, 1.0) END AS pen_adult,
       CASE WHEN age18_24 = 0 THEN NULL ELSE least(young / age18_24, 1.0) END AS pen_young,
       CASE WHEN age18plus = 0 THEN NULL ELSE least(active / age18plus, 1.0) END AS pen_active
FROM b
