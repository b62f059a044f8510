-- z-scores of log applicants, spend and active workers over the whole panel.
WITH p AS @include(market_month_panel),
x AS (
  SELECT market_id, month,
         CASE WHEN applicants > 0 THEN ln(applicants) END AS a,
         CASE WHEN spend > 0 THEN ln(spend) END AS s,
         CASE WHEN active_workers > 0 THEN ln(active_workers) END AS w
  FROM p
),
st AS (
  SELECT avg(a) AS ma, stddev_samp(a) AS sa, avg(s) AS ms, stddev_samp(s) AS ss,
         avg(w) AS mw, stddev_samp(w) AS sw
  FROM x
)
SELECT market_id, month,
       CASE WHEN sa <> 0 THEN (a - ma) / sa END AS z_applicants,
       CASE WHEN ss <> 0 THEN (s - ms) / ss END AS z_spend,
       CASE WHEN sw <> 0 THEN (w - mw) / sw END AS z_active_workers
FROM x, st
