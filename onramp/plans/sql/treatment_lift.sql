-- Per treatment arm and week: pay, hour and worker deltas against control and the
-- cost of each increment, for all markets and for the top 80% by market pay delta.
WITH mw AS (
  SELECT s.market_id, m.arm, CAST(date_trunc('week', s.check_in) AS DATE) AS week,
         sum(s.pay_cents) / 100.0 AS pay, CAST(sum(s.deliveries) AS DOUBLE) AS deliveries,
         sum(s.shift_seconds) / 3600.0 AS hours, CAST(count(DISTINCT s.worker_id) AS DOUBLE) AS wad
  FROM shifts s JOIN markets m ON s.market_id = m.market_id
  WHERE m.arm <> 'holdout'
  GROUP BY ALL
),
n_all AS (SELECT arm, CAST(count(*) AS DOUBLE) AS markets FROM markets WHERE arm <> 'holdout' GROUP BY arm),
c_rate AS (
  SELECT sum(pay) / nullif(sum(deliveries), 0) AS r FROM mw WHERE arm = 'control'
),
pm AS (
  SELECT arm, market_id, sum(pay) - (SELECT r FROM c_rate) * sum(deliveries) AS delta
  FROM mw WHERE arm <> 'control' GROUP BY arm, market_id
),
kept AS (
  SELECT arm, market_id FROM (
    SELECT *, percent_rank() OVER (PARTITION BY arm ORDER BY delta DESC) AS pr FROM pm)
  WHERE pr <= 0.8
),
n_top AS (SELECT arm, CAST(count(*) AS DOUBLE) AS markets FROM kept GROUP BY arm),
arms AS (
  SELECT 'all' AS scope, mw.arm, week, sum(pay) AS pay, sum(deliveries) AS deliveries,
         sum(hours) AS hours, sum(wad) AS wad, any_value(n_all.markets) AS markets
  FROM mw JOIN n_all ON mw.arm = n_all.arm GROUP BY mw.arm, week
  UNION ALL
  SELECT 'top80', mw.arm, week, sum(pay), sum(deliveries), sum(hours), sum(wad),
         any_value(n_top.markets)
  FROM mw JOIN kept ON mw.arm = kept.arm AND mw.market_id = kept.market_id
  JOIN n_top ON mw.arm = n_top.arm GROUP BY mw.arm, week
),
ctrl AS (SELECT * FROM arms WHERE arm = 'control' AND scope = 'all'),
d AS (
  SELECT a.arm, a.week, a.scope,
         a.deliveries * (a.pay / nullif(a.deliveries, 0) - c.pay / nullif(c.deliveries, 0)) AS pay_delta,
         a.hours - c.hours * (a.markets / c.markets) AS hours_delta,
         a.wad - c.wad * (a.markets / c.markets) AS wad_delta
  FROM arms a LEFT JOIN ctrl c ON a.week = c.week
  WHERE a.arm <> 'control'
)
SELECT arm, week, scope, pay_delta, hours_delta, wad_delta,
       pay_delta / nullif(hours_delta, 0) AS cost_per_hour,
       pay_delta / nullif(wad_delta, 0) AS cost_per_wad
FROM d
