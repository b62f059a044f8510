-- Markets whose last-week delivery, supply and budget buckets are within one step
-- of the busiest market's.
WITH b AS (
  SELECT CAST(date_trunc('week', max(active_date) + 1) AS DATE) - 7 AS lo,
         CAST(date_trunc('week', max(active_date) + 1) AS DATE) AS hi
  FROM deliveries
),
dl AS (
  SELECT market_id, count(*) AS deliveries FROM deliveries, b
  WHERE is_valid AND active_date >= b.lo AND active_date < b.hi GROUP BY market_id
),
hrs AS (
  SELECT market_id, sum(shift_seconds) / 3600.0 AS hours FROM shifts, b
  WHERE check_in >= CAST(b.lo AS TIMESTAMP) AND check_in < CAST(b.hi AS TIMESTAMP)
  GROUP BY market_id
),
bud AS (
  SELECT market_id, CAST(sum(amount) AS DOUBLE) AS budget FROM spend, b
  WHERE spend_date >= b.lo AND spend_date < b.hi GROUP BY market_id
),
m AS (
  SELECT k.market_id, CAST(coalesce(dl.deliveries, 0) AS BIGINT) AS deliveries,
         coalesce(hrs.hours, 0.0) AS hours, coalesce(bud.budget, 0.0) AS budget
  FROM markets k LEFT JOIN dl USING (market_id) LEFT JOIN hrs USING (market_id)
  LEFT JOIN bud USING (market_id)
),
x AS (
  SELECT *, CASE WHEN hours = 0 THEN NULL ELSE deliveries / hours END AS deliveries_per_hour
  FROM m
),
y AS (
  SELECT *, CAST(round(deliveries / 1000.0) * 1000 AS BIGINT) AS deliveries_bucket,
         round(round(deliveries_per_hour / 0.1) * 0.1, 6) AS dph_bucket,
         round(budget / 5000.0) * 5000.0 AS budget_bucket
  FROM x
),
tgt AS (
  SELECT deliveries_bucket AS td, dph_bucket AS th, budget_bucket AS tb
  FROM y ORDER BY deliveries DESC, market_id LIMIT 1
)
SELECT market_id, deliveries, hours, deliveries_per_hour, budget, deliveries_bucket,
       dph_bucket, budget_bucket,
       coalesce(abs(round((deliveries_bucket - td) / 1000.0, 6)) <= 1, false)
       AND coalesce(abs(round((dph_bucket - th) / 0.1, 6)) <= 1, false)
       AND coalesce(abs(round((budget_bucket - tb) / 5000.0, 6)) <= 1, false) AS is_peer
FROM y, tgt
