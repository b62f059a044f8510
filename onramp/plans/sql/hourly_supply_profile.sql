-- Online hours (shift time split over local clock hours) and deliveries created
-- per local week and hour of day.
WITH s AS (
  SELECT check_in AS s, check_out AS e
  FROM shifts WHERE check_out IS NOT NULL AND check_out > check_in
),
h AS (
  SELECT s, e, unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e),
                                      INTERVAL 1 HOUR)) AS h
  FROM s
),
o AS (
  SELECT CAST(date_trunc('week', timezone('America/Los_Angeles', timezone('UTC', h))) AS DATE) AS week,
         CAST(hour(timezone('America/Los_Angeles', timezone('UTC', h))) AS INTEGER) AS hour,
         sum(epoch_us(least(e, h + INTERVAL 1 HOUR)) - epoch_us(greatest(s, h))) / 3.6e9 AS online_hours
  FROM h WHERE least(e, h + INTERVAL 1 HOUR) > greatest(s, h)
  GROUP BY ALL
),
d AS (
  SELECT CAST(date_trunc('week', t) AS DATE) AS week, CAST(hour(t) AS INTEGER) AS hour,
         count(*) AS deliveries
  FROM (SELECT timezone('America/Los_Angeles', timezone('UTC', created_at)) AS t
        FROM deliveries WHERE is_valid)
  GROUP BY ALL
)
SELECT coalesce(o.week, d.week) AS week, coalesce(o.hour, d.hour) AS hour,
       CAST(coalesce(d.deliveries, 0) AS BIGINT) AS deliveries,
       coalesce(o.online_hours, 0.0) AS online_hours,
       CASE WHEN coalesce(o.online_hours, 0.0) = 0 THEN NULL
            ELSE coalesce(d.deliveries, 0) / o.online_hours END AS deliveries_per_online_hour
FROM o FULL JOIN d ON o.week = d.week AND o.hour = d.hour
