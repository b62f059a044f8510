-- Heat-map impressions each worker saw from activation to the end of the activation week.
WITH act AS (
  SELECT a.worker_id, min(s.event_at) AS activation
  FROM applicants a JOIN step_events s ON s.link = a.link
  WHERE a.worker_id IS NOT NULL AND s.step = 'account_activated'
  GROUP BY a.worker_id
),
anchor AS (
  SELECT worker_id, activation, CAST(date_trunc('week', activation) AS DATE) AS activation_week
  FROM act
),
imp AS (
  SELECT TRY_CAST(trim(worker_id) AS BIGINT) AS worker_id, event_at,
         lower(trim(busyness)) AS busyness
  FROM impressions
),
j AS (
  SELECT i.worker_id, n.activation_week, i.event_at, i.busyness
  FROM imp i JOIN anchor n ON i.worker_id = n.worker_id
  WHERE i.busyness IS NOT NULL
    AND i.event_at >= n.activation
    AND i.event_at < CAST(n.activation_week + INTERVAL 7 DAY AS TIMESTAMP)
),
g AS (
  SELECT worker_id, activation_week, count(*) AS total,
         CAST(sum(CASE WHEN busyness IN ('busy', 'very_busy') THEN 1 ELSE 0 END) AS BIGINT) AS busy,
         first(busyness ORDER BY event_at, busyness) AS first_busyness,
         first(busyness ORDER BY event_at DESC, busyness DESC) AS last_busyness
  FROM j GROUP BY worker_id, activation_week
)
SELECT worker_id, activation_week, total, busy, busy / total AS busy_rate,
       first_busyness, last_busyness, busy > 0 AS has_busy,
       first_busyness IN ('busy', 'very_busy') AS first_is_busy,
       last_busyness IN ('busy', 'very_busy') AS last_is_busy
FROM g
