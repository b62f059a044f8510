-- Marginal cost per new worker as cost per active worker-week and per hour at
-- 26 weeks, 52 weeks and lifetime (260 weeks) of each market's retention.
WITH v AS (SELECT * FROM deliveries WHERE is_valid),
first_d AS (
  SELECT worker_id, CAST(date_trunc('week', min(active_date)) AS DATE) AS cohort,
         first(market_id ORDER BY active_date, market_id) AS market_id
  FROM v GROUP BY worker_id
), weeks AS (
  SELECT DISTINCT worker_id, CAST(date_trunc('week', active_date) AS DATE) AS week FROM v
), act AS (
  SELECT f.market_id, f.cohort, CAST((w.week - f.cohort) / 7 AS INTEGER) AS t, count(*) AS n
  FROM weeks w JOIN first_d f ON w.worker_id = f.worker_id
  WHERE (w.week - f.cohort) / 7 BETWEEN 0 AND 259 GROUP BY 1, 2, 3
), pooled AS (
  SELECT market_id, cohort, t, n FROM act
  UNION ALL SELECT 0, cohort, t, sum(n) FROM act GROUP BY 2, 3
), base AS (SELECT market_id, cohort, n AS b FROM pooled WHERE t = 0),
ret AS (
  SELECT p.market_id, p.t, avg(p.n / b.b) AS retention
  FROM pooled p JOIN base b ON p.market_id = b.market_id AND p.cohort = b.cohort
  GROUP BY 1, 2
), ratios AS (
  SELECT market_id, sum(retention) FILTER (WHERE t < 26) AS w26,
         sum(retention) FILTER (WHERE t < 52) AS w52, sum(retention) FILTER (WHERE t < 260) AS wl
  FROM ret GROUP BY market_id
), m AS (
  SELECT mc.market_id, mc.scenario, mc.m_new_workers, r.w26, r.w52, r.wl
  FROM @include(marginal_cost) mc LEFT JOIN ratios r ON mc.market_id = r.market_id
)
SELECT market_id, scenario,
       m_new_workers / nullif(w26, 0) AS cpwad_26, m_new_workers / nullif(w52, 0) AS cpwad_52,
       m_new_workers / nullif(wl, 0) AS cpwad_life,
       m_new_workers / nullif(w26, 0) / 13.0 AS cph_26, m_new_workers / nullif(w52, 0) / 13.0 AS cph_52,
       m_new_workers / nullif(wl, 0) / 13.0 AS cph_life
FROM m
