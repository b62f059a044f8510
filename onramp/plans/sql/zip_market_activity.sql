-- Monthly applicants, deliveries and active workers by the market of a ZIP code.
WITH places AS (
  SELECT zip, CAST(nullif(coalesce(override_id, market_id), 99999) AS INTEGER) AS market_id FROM zip_crosswalk
), a AS (
  SELECT p.market_id, CAST(date_trunc('month', applied_date) AS DATE) AS month, count(*) AS n
  FROM applicants LEFT JOIN places p ON p.zip = lpad(left(trim(applicants.zip), 5), 5, '0')
  WHERE country_id = 1 GROUP BY ALL
), d AS (
  SELECT p.market_id, CAST(date_trunc('month', d.created_at) AS DATE) AS month, count(*) AS n,
         count(DISTINCT worker_id) AS workers
  FROM deliveries d LEFT JOIN stores s ON s.store_id = d.store_id
  LEFT JOIN places p ON p.zip = lpad(left(trim(s.zip), 5), 5, '0')
  WHERE is_valid AND NOT is_pickup AND is_test IS NOT TRUE
    AND coalesce(fulfillment, '') NOT IN ('virtual', 'shipping', 'merchant_fleet')
  GROUP BY ALL
)
SELECT coalesce(a.market_id, d.market_id) AS market_id, coalesce(a.month, d.month) AS month,
       coalesce(a.n, 0) AS applicants, coalesce(d.n, 0) AS deliveries, coalesce(d.workers, 0) AS active_workers
FROM a FULL JOIN d ON coalesce(a.market_id, -1) = coalesce(d.market_id, -1) AND a.month = d.month
