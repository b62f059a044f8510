-- Piecewise-linear lookup of each market's predicted curve at its observed spend values.
WITH p AS (SELECT * FROM @include(curve_prediction) cp WHERE y IS NOT NULL),
t AS (
  SELECT DISTINCT market_id, CAST(paid_spend AS DOUBLE) AS x
  FROM @include(acquisition_cost_weekly) acq
  WHERE paid_spend IS NOT NULL AND cpa IS NOT NULL AND isfinite(cpa)
),
nb AS (
  SELECT t.market_id, t.x, max(p.x) FILTER (WHERE p.x <= t.x) AS x0,
         min(p.x) FILTER (WHERE p.x >= t.x) AS x1
  FROM t LEFT JOIN p ON p.market_id = t.market_id
  GROUP BY t.market_id, t.x
),
v AS (
  SELECT nb.*, p0.y AS y0, p1.y AS y1
  FROM nb LEFT JOIN p p0 ON p0.market_id = nb.market_id AND p0.x = nb.x0
          LEFT JOIN p p1 ON p1.market_id = nb.market_id AND p1.x = nb.x1
)
SELECT market_id, x,
       CASE WHEN x0 IS NULL THEN y1 WHEN x1 IS NULL THEN y0 WHEN x1 = x0 THEN y0
            ELSE y0 + (y1 - y0) * (x - x0) / (x1 - x0) END AS y
FROM v
