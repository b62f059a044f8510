-- Best saturation scale s of y = a + b (1 - exp(-s x)) over 25 geometric values
-- from 1 / (10 max x) to 10 / median x; the first grid value wins ties.
WITH d AS (
  SELECT market_id, CAST(paid_spend AS DOUBLE) AS x, cpa AS y
  FROM @include(acquisition_cost_weekly) acq
  WHERE paid_spend IS NOT NULL AND cpa IS NOT NULL AND isfinite(cpa)
),
pos AS (
  SELECT market_id, 1.0 / (10.0 * max(x)) AS lo, 10.0 / quantile_cont(x, 0.5) AS hi
  FROM d WHERE x > 0 GROUP BY market_id
),
grid AS (
  SELECT market_id, gi, lo * pow(hi / lo, gi / 24.0) AS s
  FROM pos, (SELECT unnest(range(0, 25)) AS gi) g
),
fits AS (
  SELECT g.market_id, g.gi, g.s, count(*) AS n,
         regr_intercept(d.y, 1.0 - exp(-g.s * d.x)) AS a,
         regr_slope(d.y, 1.0 - exp(-g.s * d.x)) AS b,
         regr_r2(d.y, 1.0 - exp(-g.s * d.x)) AS r2,
         var_pop(1.0 - exp(-g.s * d.x)) AS vu
  FROM grid g JOIN d ON d.market_id = g.market_id
  GROUP BY g.market_id, g.gi, g.s
),
ok AS (
  SELECT * FROM fits WHERE n >= 3 AND vu > 0 AND r2 IS NOT NULL
),
best AS (
  SELECT market_id, s, a, b, r2,
         row_number() OVER (PARTITION BY market_id ORDER BY round(r2, 12) DESC, gi) AS rn
  FROM ok
),
rows_ AS (SELECT market_id, count(*) AS n FROM d GROUP BY market_id)
SELECT r.market_id,
       CASE WHEN r.n >= 3 THEN b.s END AS s, CASE WHEN r.n >= 3 THEN b.a END AS a,
       CASE WHEN r.n >= 3 THEN b.b END AS b, CASE WHEN r.n >= 3 THEN b.r2 END AS r2
FROM rows_ r LEFT JOIN best b ON b.market_id = r.market_id AND b.rn = 1
