-- Distinct workers and shifts per week, month and quarter by market, state, country and overall.
WITH s AS (
  SELECT s.market_id, s.worker_id, s.check_in, regexp_extract(m.name, '[^,]*$') AS state, m.country_id
  FROM shifts s LEFT JOIN markets m USING (market_id)
),
p AS (
  SELECT *, 'week' AS grain, CAST(date_trunc('week', check_in) AS DATE) AS period FROM s
  UNION ALL SELECT *, 'month', CAST(date_trunc('month', check_in) AS DATE) FROM s
  UNION ALL SELECT *, 'quarter', CAST(date_trunc('quarter', check_in) AS DATE) FROM s
),
a AS (
  SELECT grain, period, worker_id, 'market' AS level, CAST(market_id AS VARCHAR) AS area FROM p
  UNION ALL SELECT grain, period, worker_id, 'state', ltrim(state) FROM p
  UNION ALL SELECT grain, period, worker_id, 'country', CAST(country_id AS VARCHAR) FROM p
  UNION ALL SELECT grain, period, worker_id, 'all', 'all' FROM p
)
SELECT grain, period, level, area, count(DISTINCT worker_id) AS workers, count(*) AS shifts
FROM a WHERE area IS NOT NULL
GROUP BY grain, period, level, area
