-- Workers by the market of their latest valid delivery's store and by age band.
WITH ranked AS (
  SELECT worker_id, store_id,
         row_number() OVER (PARTITION BY worker_id ORDER BY created_at DESC, delivery_id DESC) AS rn
  FROM deliveries WHERE is_valid
),
ages AS (
  SELECT worker_id, arg_min(age, applicant_id) AS age
  FROM applicants WHERE worker_id IS NOT NULL GROUP BY worker_id
),
w AS (
  SELECT r.worker_id, m.market_id,
         CASE WHEN a.age BETWEEN 18 AND 24 THEN '18-24'
              WHEN a.age BETWEEN 25 AND 44 THEN '25-44'
              WHEN a.age >= 45 THEN '45+'
              ELSE 'unknown' END AS band
  FROM ranked r
  LEFT JOIN @include(store_market_mapping) m ON r.store_id = m.store_id
  LEFT JOIN ages a ON r.worker_id = a.worker_id
  WHERE r.rn = 1
)
SELECT market_id, band, count(DISTINCT worker_id) AS workers FROM w GROUP BY market_id, band
