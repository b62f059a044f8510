-- Market x month panel with year-on-year changes over the months having applicants.
WITH apps AS (
  SELECT market_id, CAST(date_trunc('month', applied_date) AS DATE) AS month,
         count(DISTINCT applicant_id) AS applicants
  FROM applicants GROUP BY ALL
),
dl AS (
  SELECT market_id, CAST(date_trunc('month', active_date) AS DATE) AS month,
         count(*) AS deliveries, count(DISTINCT worker_id) AS active_workers
  FROM deliveries WHERE is_valid GROUP BY ALL
),
sp AS (
  SELECT market_id, CAST(date_trunc('month', spend_date) AS DATE) AS month,
         CAST(sum(amount) AS DOUBLE) AS spend
  FROM spend GROUP BY ALL
),
grid AS (
  SELECT market_id, age18plus,
         CAST(unnest(generate_series(CAST((SELECT min(month) FROM apps) AS TIMESTAMP),
                                     CAST((SELECT max(month) FROM apps) AS TIMESTAMP),
                                     INTERVAL 1 MONTH)) AS DATE) AS month
  FROM markets
),
p AS (
  SELECT g.market_id, g.month,
         CAST(coalesce(a.applicants, 0) AS BIGINT) AS applicants,
         CAST(coalesce(d.deliveries, 0) AS BIGINT) AS deliveries,
         CAST(coalesce(d.active_workers, 0) AS BIGINT) AS active_workers,
         coalesce(s.spend, 0.0) AS spend, g.age18plus AS population
  FROM grid g
  LEFT JOIN apps a ON a.market_id = g.market_id AND a.month = g.month
  LEFT JOIN dl d ON d.market_id = g.market_id AND d.month = g.month
  LEFT JOIN sp s ON s.market_id = g.market_id AND s.month = g.month
)
SELECT market_id, month, applicants, deliveries, active_workers, spend, population,
       CASE WHEN lag(applicants, 12) OVER w <> 0
            THEN applicants / lag(applicants, 12) OVER w - 1 END AS yoy_applicants,
       CASE WHEN lag(spend, 12) OVER w <> 0 THEN spend / lag(spend, 12) OVER w - 1 END AS yoy_spend
FROM p
WINDOW w AS (PARTITION BY market_id ORDER BY month)
