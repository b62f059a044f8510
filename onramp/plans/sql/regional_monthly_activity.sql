-- Monthly applicants by applicant market, deliveries and active workers by store market.
WITH apps AS (
  SELECT market_id, CAST(date_trunc('month', applied_date) AS DATE) AS month,
         count(*) AS applicants
  FROM applicants GROUP BY ALL
),
m AS (SELECT store_id, market_id FROM @include(store_market_mapping) x WHERE mapped AND NOT is_test),
dl AS (
  SELECT m.market_id, CAST(date_trunc('month', d.active_date) AS DATE) AS month,
         count(*) AS deliveries, count(DISTINCT d.worker_id) AS active_workers
  FROM deliveries d JOIN m ON d.store_id = m.store_id
  WHERE d.is_valid GROUP BY ALL
)
SELECT coalesce(a.market_id, d.market_id) AS market_id, coalesce(a.month, d.month) AS month,
       CAST(coalesce(a.applicants, 0) AS BIGINT) AS applicants,
       CAST(coalesce(d.deliveries, 0) AS BIGINT) AS deliveries,
       CAST(coalesce(d.active_workers, 0) AS BIGINT) AS active_workers
FROM apps a FULL JOIN dl d ON a.market_id = d.market_id AND a.month = d.month
