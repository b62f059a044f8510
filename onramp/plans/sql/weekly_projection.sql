-- Planned applicants spread over the weeks after their own by the landing and retention curves.
WITH p AS (
  SELECT market_id, scenario, active_week, coalesce(sum(applicants), 0) AS a
  FROM @include(latest_forecast_snapshot) f WHERE horizon_spend = 0 GROUP BY ALL
), l AS MATERIALIZED (SELECT * FROM @include(landing_curve) lc),
r AS MATERIALIZED (SELECT * FROM @include(retention_curve) rc),
added AS (
  SELECT p.market_id, scenario, active_week + 7 * h AS week, sum(a * landing) AS new_workers, 0.0 AS active
  FROM p JOIN l ON l.market_id = p.market_id WHERE h BETWEEN 0 AND 52 GROUP BY ALL
  UNION ALL
  SELECT p.market_id, scenario, active_week + 7 * (h + t), 0.0, sum(a * landing * retention)
  FROM p JOIN l ON l.market_id = p.market_id JOIN r ON r.market_id = p.market_id
  WHERE h >= 0 AND t >= 0 AND h + t <= 52 GROUP BY ALL
), weeks AS (
  SELECT market_id, scenario,
         CAST(unnest(generate_series(min(active_week), max(active_week) + 364, INTERVAL 7 DAY)) AS DATE) AS week
  FROM p GROUP BY market_id, scenario
), g AS (
  SELECT w.market_id, w.scenario, w.week, coalesce(any_value(p.a), 0) AS applicants,
         coalesce(sum(new_workers), 0) AS new_workers, coalesce(sum(active), 0) AS active_workers
  FROM weeks w
  LEFT JOIN p ON p.market_id = w.market_id AND p.scenario = w.scenario AND p.active_week = w.week
  LEFT JOIN added d ON d.market_id = w.market_id AND d.scenario = w.scenario AND d.week = w.week
  GROUP BY ALL
)
SELECT *, 13.0 * active_workers AS hours,
       sum(new_workers) OVER (PARTITION BY market_id, scenario ORDER BY week) AS cum_new_workers
FROM g
