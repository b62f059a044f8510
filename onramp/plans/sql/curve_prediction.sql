-- Each market's selected curve on 500 evenly spaced spend values over its observed range.
WITH m AS @include(_best_models),
g AS (
  SELECT DISTINCT market_id, kind, a, b, c, s,
         CASE WHEN hi > lo THEN lo + (hi - lo) * i / 499.0 ELSE lo END AS x
  FROM m, (SELECT unnest(range(0, 500)) AS i) r
)
SELECT market_id, x,
       CASE kind WHEN 'linear' THEN a + b * x
                 WHEN 'log' THEN CASE WHEN x > 0 THEN a + b * ln(x) END
                 WHEN 'power' THEN a + b * pow(x, 2.0)
                 WHEN 'quadratic' THEN a + b * x + c * x * x
                 WHEN 'exp' THEN a + b * exp(x / s)
                 WHEN 'saturating' THEN a + b * (1.0 - exp(-s * x)) END AS y
FROM g
