-- Outcomes of mature applicant cohorts against what the curves project for them.
WITH d AS (
  SELECT DISTINCT worker_id, CAST(date_trunc('week', active_date) AS DATE) AS week FROM deliveries WHERE is_valid
), a AS (
  SELECT unnest([0, market_id]) AS market_id, worker_id, CAST(date_trunc('week', applied_date) AS DATE) AS cohort,
         CAST(date_trunc('week', first_job_date) AS DATE) AS started
  FROM applicants
), m AS (
  SELECT a.*, horizon FROM a, (VALUES (26), (52)) v(horizon)
  WHERE cohort + 7 * horizon <= (SELECT max(week) FROM d)
), n AS (
  SELECT market_id, horizon, count(DISTINCT cohort) AS cohorts, count(*) AS applicants,
         count(*) FILTER (started >= cohort AND started < cohort + 7 * horizon) AS actual_new
  FROM m GROUP BY ALL
), w AS (
  SELECT market_id, horizon, count(*) AS actual_active
  FROM (SELECT DISTINCT m.market_id, horizon, cohort, m.worker_id, week
        FROM m JOIN d ON d.worker_id = m.worker_id AND week >= cohort AND week < cohort + 7 * horizon)
  GROUP BY ALL
), l AS MATERIALIZED (SELECT * FROM @include(landing_curve) lc),
r AS MATERIALIZED (SELECT * FROM @include(retention_curve) rc),
k AS (
  SELECT n.*, coalesce(actual_active, 0) AS active,
         n.applicants * coalesce((SELECT sum(landing) FROM l WHERE l.market_id = n.market_id
                                    AND h >= 0 AND h < n.horizon), 0.0) AS projected_new,
         n.applicants * coalesce((SELECT sum(landing * retention) FROM l JOIN r ON r.market_id = l.market_id
                                  WHERE l.market_id = n.market_id AND h >= 0 AND t >= 0
                                    AND h + t < n.horizon), 0.0) AS projected_active
  FROM n LEFT JOIN w ON w.market_id = n.market_id AND w.horizon = n.horizon
)
SELECT market_id, horizon, cohorts, applicants, actual_new, projected_new,
       actual_new / nullif(projected_new, 0) AS factor_new, active AS actual_active, projected_active,
       active / nullif(projected_active, 0) AS factor_active
FROM k
