-- Each weekly rate against the previous row and against the previous calendar month's mean.
WITH r AS @include(weekly_conversion_rates),
m AS (
  SELECT *, CAST(date_trunc('month', week) AS DATE) AS month,
         lag(value) OVER (PARTITION BY metric ORDER BY week) AS prev_value
  FROM r
),
mm AS (
  SELECT metric, month, avg(value) AS month_mean FROM m GROUP BY metric, month
),
j AS (
  SELECT m.*, mm.month_mean AS prev_month_mean
  FROM m LEFT JOIN mm
    ON mm.metric = m.metric AND mm.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
)
SELECT week, metric, value, prev_value,
       value - prev_value AS wow_abs,
       CASE WHEN prev_value = 0 THEN 0.0 ELSE (value - prev_value) / prev_value END AS wow_rel,
       prev_month_mean,
       value - prev_month_mean AS mom_abs,
       CASE WHEN prev_month_mean = 0 THEN 0.0
            ELSE (value - prev_month_mean) / prev_month_mean END AS mom_rel,
       coalesce(value - prev_value < 0, false) AS wow_decline,
       coalesce(value - prev_month_mean < 0, false) AS mom_decline
FROM j
