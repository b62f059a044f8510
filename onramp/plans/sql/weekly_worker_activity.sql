-- Per worker and Monday week of check-in: shift counts, sums and rates.
SELECT worker_id,
       CAST(date_trunc('week', check_in) AS DATE) AS week,
       count(*) AS shifts,
       CAST(sum(assigns) AS BIGINT) AS assigns,
       CAST(sum(accepts) AS BIGINT) AS accepts,
       CAST(sum(deliveries) AS BIGINT) AS deliveries,
       CASE WHEN sum(assigns) = 0 THEN 0.0 ELSE sum(accepts) / sum(assigns) END AS accept_rate,
       CASE WHEN sum(accepts) = 0 THEN 0.0 ELSE sum(deliveries) / sum(accepts) END AS completion_rate,
       sum(assigns) > 0 AS has_assign,
       sum(accepts) > 0 AS has_accept,
       sum(deliveries) > 0 AS has_delivery
FROM shifts
GROUP BY 1, 2
