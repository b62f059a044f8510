-- Spend at which each market's selected curve reaches its mean observed CPA.
WITH m AS @include(_best_models),
r AS (
  SELECT market_id, kind, a, b, c, s, mean_y AS y,
         CASE WHEN b <> 0 THEN (mean_y - a) / b END AS r,
         b * b - 4.0 * c * (a - mean_y) AS disc
  FROM m
),
q AS (
  SELECT *,
         CASE WHEN disc >= 0 AND c <> 0 THEN (-b + sqrt(disc)) / (2.0 * c) END AS r1,
         CASE WHEN disc >= 0 AND c <> 0 THEN (-b - sqrt(disc)) / (2.0 * c) END AS r2
  FROM r
),
x AS (
  SELECT market_id, y,
         CASE kind WHEN 'linear' THEN r
                   WHEN 'log' THEN exp(r)
                   WHEN 'power' THEN CASE WHEN r >= 0 THEN sqrt(r) END
                   WHEN 'exp' THEN CASE WHEN r > 0 THEN s * ln(r) END
                   WHEN 'saturating' THEN CASE WHEN r < 1 THEN -ln(1.0 - r) / s END
                   WHEN 'quadratic' THEN
                     CASE WHEN c = 0 THEN r
                          WHEN disc >= 0 THEN CASE WHEN r1 > 0 AND (r2 <= 0 OR r2 IS NULL OR r1 >= r2) THEN r1
                                                   WHEN r2 > 0 THEN r2 END END END AS x
  FROM q
)
SELECT market_id, y, CASE WHEN x > 0 AND isfinite(x) THEN x END AS x FROM x
