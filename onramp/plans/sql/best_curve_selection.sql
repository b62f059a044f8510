-- Per market the curve shape with the highest R² rounded to 4 places; shape order
-- linear, log, power, quadratic, exp, saturating breaks ties; failed fits last.
WITH f AS @include(cpa_curve_fit),
sat AS @include(curve_scale_search),
mx AS (
  SELECT market_id, max(CAST(paid_spend AS DOUBLE)) / 10.0 AS s_exp
  FROM @include(acquisition_cost_weekly) acq
  WHERE paid_spend IS NOT NULL AND cpa IS NOT NULL AND isfinite(cpa)
  GROUP BY market_id
),
c AS (
  SELECT f.market_id, f.kind, f.a, f.b, f.c,
         CASE WHEN f.kind = 'exp' AND f.n >= 3 THEN mx.s_exp END AS s, f.r2,
         CASE f.kind WHEN 'linear' THEN 0 WHEN 'log' THEN 1 WHEN 'power' THEN 2
                     WHEN 'quadratic' THEN 3 ELSE 4 END AS pos
  FROM f LEFT JOIN mx ON f.market_id = mx.market_id
  UNION ALL
  SELECT market_id, 'saturating', a, b, CAST(NULL AS DOUBLE), s, r2, 5 FROM sat
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY market_id
                               ORDER BY round(r2, 4) DESC NULLS LAST, pos) AS rn
  FROM c
)
SELECT market_id, kind, a, b, c, s, r2 FROM r WHERE rn = 1
