-- Mean weekly applicants of each market with deliveries, converted at a flat 0.28 with
-- no landing delay, then retention up to 52 weeks for worker-weeks and 170 lifetime hours.
WITH plans AS (
  SELECT market_id, avg(n) AS applicants
  FROM (SELECT market_id, date_trunc('week', applied_date) AS w, count(*) AS n
        FROM applicants GROUP BY ALL)
  WHERE market_id IN (SELECT market_id FROM deliveries)
  GROUP BY market_id
),
r AS (
  SELECT market_id, sum(retention) AS rsum
  FROM @include(retention_curve) rc WHERE t BETWEEN 0 AND 52 GROUP BY market_id
)
SELECT CAST(p.market_id AS INTEGER) AS market_id, CAST(p.applicants AS DOUBLE) AS applicants,
       p.applicants * 0.28 AS new_workers,
       p.applicants * 0.28 * coalesce(r.rsum, 0.0) AS wad,
       p.applicants * 0.28 * 170.0 AS hours
FROM plans p LEFT JOIN r ON p.market_id = r.market_id
