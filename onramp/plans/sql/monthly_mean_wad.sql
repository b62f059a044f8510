-- Weekly active workers per market, averaged over the weeks of each month.
WITH w AS (
  SELECT market_id, CAST(date_trunc('week', active_date) AS DATE) AS week,
         count(DISTINCT worker_id) AS wad
  FROM deliveries WHERE is_valid GROUP BY 1, 2
)
SELECT market_id, CAST(date_trunc('month', week) AS DATE) AS month, count(*) AS weeks,
       avg(wad) AS mean_wad, max(wad) AS max_wad
FROM w GROUP BY 1, 2
