-- Each market's mean weekly applicants projected through its landing and retention curves.
WITH plans AS (
  SELECT market_id, avg(n) AS applicants
  FROM (SELECT market_id, date_trunc('week', applied_date) AS w, count(*) AS n
        FROM applicants GROUP BY ALL)
  GROUP BY market_id
),
l AS (SELECT market_id, h, landing FROM @include(landing_curve) lc WHERE h BETWEEN 0 AND 52),
r AS (SELECT market_id, t, retention FROM @include(retention_curve) rc WHERE t BETWEEN 0 AND 52),
k AS (
  SELECT l.market_id, sum(l.landing) AS k_new,
         sum(l.landing * coalesce((SELECT sum(r.retention) FROM r
                                   WHERE r.market_id = l.market_id AND r.t <= 52 - l.h), 0.0)) AS k_wad
  FROM l GROUP BY l.market_id
)
SELECT CAST(p.market_id AS INTEGER) AS market_id, CAST(p.applicants AS DOUBLE) AS applicants,
       p.applicants * coalesce(k.k_new, 0.0) AS new_workers,
       p.applicants * coalesce(k.k_wad, 0.0) AS wad,
       p.applicants * coalesce(k.k_wad, 0.0) * 13.0 AS hours
FROM plans p LEFT JOIN k ON p.market_id = k.market_id
