-- Least-squares fits of weekly CPA on paid spend per market for five curve shapes.
WITH d AS (
  SELECT market_id, CAST(paid_spend AS DOUBLE) AS x, cpa AS y
  FROM @include(acquisition_cost_weekly) acq
  WHERE paid_spend IS NOT NULL AND cpa IS NOT NULL AND isfinite(cpa)
),
m AS (
  SELECT *, max(x) OVER (PARTITION BY market_id) AS mx FROM d
),
one AS (
  SELECT market_id, 'linear' AS kind, x AS u, y FROM m
  UNION ALL SELECT market_id, 'log', CASE WHEN x > 0 THEN ln(x) END, y FROM m
  UNION ALL SELECT market_id, 'power', pow(x, 2.0), y FROM m
  UNION ALL SELECT market_id, 'exp', CASE WHEN mx <> 0 THEN exp(x / (mx / 10.0)) END, y FROM m
),
fit1 AS (
  SELECT market_id, kind, count(*) AS n,
         regr_intercept(y, u) AS a, regr_slope(y, u) AS b, CAST(NULL AS DOUBLE) AS c,
         regr_r2(y, u) AS r2, var_pop(u) AS vu
  FROM one WHERE u IS NOT NULL AND isfinite(u) GROUP BY market_id, kind
),
q AS (
  SELECT market_id, x / (CASE WHEN abs(mx) > 0 THEN abs(mx) ELSE 1.0 END) AS u,
         pow(x / (CASE WHEN abs(mx) > 0 THEN abs(mx) ELSE 1.0 END), 2) AS v,
         CASE WHEN abs(mx) > 0 THEN abs(mx) ELSE 1.0 END AS k, y
  FROM m
),
qm AS (
  SELECT market_id, count(*) AS n, any_value(k) AS k, avg(u) AS mu, avg(v) AS mv, avg(y) AS my,
         var_pop(u) AS suu, var_pop(v) AS svv, covar_pop(u, v) AS suv,
         covar_pop(u, y) AS suy, covar_pop(v, y) AS svy, var_pop(y) AS syy
  FROM q GROUP BY market_id
),
qs AS (
  SELECT *, suu * svv - suv * suv AS det FROM qm
),
qf AS (
  SELECT market_id, n, k, my, mu, mv, syy, det, suu, svv,
         (svv * suy - suv * svy) / nullif(det, 0) AS b1,
         (suu * svy - suv * suy) / nullif(det, 0) AS c1, suy, svy
  FROM qs
),
fit2 AS (
  SELECT market_id, 'quadratic' AS kind, n,
         CASE WHEN ok THEN my - b1 * mu - c1 * mv END AS a,
         CASE WHEN ok THEN b1 / k END AS b,
         CASE WHEN ok THEN c1 / (k * k) END AS c,
         CASE WHEN ok THEN (CASE WHEN syy <= 0 THEN 1.0 ELSE (b1 * suy + c1 * svy) / syy END) END AS r2
  FROM (SELECT *, n >= 3 AND abs(det) > 1e-12 * suu * svv AS ok FROM qf)
),
fits AS (
  SELECT market_id, kind, n,
         CASE WHEN n >= 3 AND vu > 0 THEN a END AS a,
         CASE WHEN n >= 3 AND vu > 0 THEN b END AS b, c,
         CASE WHEN n >= 3 AND vu > 0 THEN r2 END AS r2
  FROM fit1
  UNION ALL SELECT * FROM fit2
),
grid AS (
  SELECT DISTINCT market_id, kind
  FROM d, (VALUES ('linear'), ('log'), ('power'), ('quadratic'), ('exp')) k(kind)
)
SELECT g.market_id, g.kind, CAST(coalesce(f.n, 0) AS BIGINT) AS n, f.a, f.b, f.c, f.r2
FROM grid g LEFT JOIN fits f ON f.market_id = g.market_id AND f.kind = g.kind
