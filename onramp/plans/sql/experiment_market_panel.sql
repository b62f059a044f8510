-- Market x week experiment tracking panel from 13 weeks before the start (12 weeks
-- before the data's last week) to the data's end.
WITH sup AS (
  SELECT market_id, CAST(date_trunc('week', check_in) AS DATE) AS week,
         sum(shift_seconds) / 3600.0 AS hours, count(DISTINCT worker_id) AS wad
  FROM shifts GROUP BY ALL
),
q AS (
  SELECT market_id, CAST(date_trunc('week', active_date) AS DATE) AS week,
         count(*) AS deliveries,
         avg(CASE WHEN delivered_at IS NOT NULL
                  THEN least(epoch_us(delivered_at) - epoch_us(created_at), 120 * 60e6) / 60e6 END)
           AS mean_minutes,
         avg(CASE WHEN quoted_at IS NOT NULL AND delivered_at IS NOT NULL
                  THEN CAST((epoch_us(delivered_at) - epoch_us(quoted_at)) / 60e6 > 20 AS DOUBLE)
             END) AS late_share
  FROM deliveries WHERE is_valid GROUP BY ALL
),
sp AS (
  SELECT market_id, CAST(date_trunc('week', spend_date) AS DATE) AS week,
         CAST(sum(amount) AS DOUBLE) AS spend
  FROM spend GROUP BY ALL
),
ap AS (
  SELECT market_id, CAST(date_trunc('week', applied_date) AS DATE) AS week,
         count(*) AS applicants,
         count(*) FILTER (WHERE first_job_date IS NOT NULL
                            AND first_job_date - applied_date BETWEEN 0 AND 7) AS converted_7d
  FROM applicants GROUP BY ALL
),
b AS (
  SELECT hi AS last_week, hi - 7 * 12 AS start, hi - 7 * 12 - 7 * 13 AS first_week
  FROM (SELECT greatest((SELECT max(week) FROM sup), (SELECT max(week) FROM q),
                        (SELECT max(week) FROM sp), (SELECT max(week) FROM ap)) AS hi)
),
grid AS (
  SELECT m.market_id, m.arm, CAST(w.week AS DATE) AS week, b.start
  FROM markets m, b,
       (SELECT unnest(generate_series(CAST(first_week AS TIMESTAMP), CAST(last_week AS TIMESTAMP),
                                      INTERVAL 7 DAY)) AS week FROM b) w
)
SELECT g.market_id, g.week, g.arm,
       CASE WHEN g.week < g.start THEN 'pre' ELSE 'post' END AS period,
       coalesce(sup.hours, 0.0) AS hours, CAST(coalesce(sup.wad, 0) AS BIGINT) AS wad,
       CAST(coalesce(q.deliveries, 0) AS BIGINT) AS deliveries, q.mean_minutes, q.late_share,
       coalesce(sp.spend, 0.0) AS spend, CAST(coalesce(ap.applicants, 0) AS BIGINT) AS applicants,
       CAST(coalesce(ap.converted_7d, 0) AS BIGINT) AS converted_7d,
       CASE WHEN coalesce(ap.applicants, 0) = 0 THEN NULL ELSE coalesce(sp.spend, 0.0) / ap.applicants END AS cpa,
       CASE WHEN coalesce(ap.converted_7d, 0) = 0 THEN NULL ELSE coalesce(sp.spend, 0.0) / ap.converted_7d END AS cpd
FROM grid g
LEFT JOIN sup ON sup.market_id = g.market_id AND sup.week = g.week
LEFT JOIN q ON q.market_id = g.market_id AND q.week = g.week
LEFT JOIN sp ON sp.market_id = g.market_id AND sp.week = g.week
LEFT JOIN ap ON ap.market_id = g.market_id AND ap.week = g.week
