-- Share of first-delivery weekly cohorts active t weeks later, mean over cohorts.
WITH v AS (SELECT * FROM deliveries WHERE is_valid),
first_d AS (
  SELECT worker_id,
         CAST(date_trunc('week', min(active_date)) AS DATE) AS cohort,
         first(market_id ORDER BY active_date, market_id) AS market_id
  FROM v GROUP BY worker_id
), weeks AS (
  SELECT DISTINCT worker_id, CAST(date_trunc('week', active_date) AS DATE) AS week FROM v
), act AS (
  SELECT f.market_id, f.cohort, CAST((w.week - f.cohort) / 7 AS INTEGER) AS t, count(*) AS n
  FROM weeks w JOIN first_d f ON w.worker_id = f.worker_id
  WHERE (w.week - f.cohort) / 7 BETWEEN 0 AND 52 GROUP BY 1, 2, 3
), pooled AS (
  SELECT market_id, cohort, t, n FROM act
  UNION ALL SELECT 0, cohort, t, sum(n) FROM act GROUP BY 2, 3
), base AS (SELECT market_id, cohort, n AS b FROM pooled WHERE t = 0)
SELECT p.market_id, p.t, avg(p.n / b.b) AS retention, count(*) AS cohorts
FROM pooled p JOIN base b ON p.market_id = b.market_id AND p.cohort = b.cohort
GROUP BY 1, 2
