-- Number, sales and workers so far of each valid delivery, in its market and overall.
WITH d AS (
  SELECT *,
    row_number() OVER (PARTITION BY market_id, worker_id ORDER BY created_at, delivery_id) = 1
      AND worker_id IS NOT NULL AS new_in_market,
    row_number() OVER (PARTITION BY worker_id ORDER BY created_at, delivery_id) = 1
      AND worker_id IS NOT NULL AS new_overall
  FROM deliveries WHERE is_valid
)
SELECT delivery_id, market_id, created_at,
  count(*) OVER m AS market_number,
  CAST(coalesce(sum(subtotal_cents) OVER m, 0) AS BIGINT) AS market_cents,
  count(*) FILTER (WHERE new_in_market) OVER m AS market_workers,
  count(*) OVER a AS total_number,
  CAST(coalesce(sum(subtotal_cents) OVER a, 0) AS BIGINT) AS total_cents,
  count(*) FILTER (WHERE new_overall) OVER a AS total_workers
FROM d
WINDOW m AS (PARTITION BY market_id ORDER BY created_at, delivery_id),
       a AS (ORDER BY created_at, delivery_id)
