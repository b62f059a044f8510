-- Horizons collapsed per market, scenario and week, then averaged over weeks.
WITH latest AS (
  SELECT * FROM forecast_cube WHERE created_at = (SELECT max(created_at) FROM forecast_cube)
), weekly AS (
  SELECT market_id, scenario, active_week, avg(spending) AS spend,
         sum(applicants) AS applicants, sum(new_workers) AS new_workers,
         sum(wad) AS wad, sum(hours) AS hours
  FROM latest WHERE horizon_spend = 0 AND horizon_conv <= 2
  GROUP BY 1, 2, 3
), agg AS (
  SELECT market_id, scenario, avg(spend) AS spend, avg(applicants) AS applicants,
         avg(new_workers) AS new_workers, avg(wad) AS wad, avg(hours) AS hours
  FROM weekly WHERE spend <> 0 GROUP BY 1, 2
)
SELECT *, spend / nullif(applicants, 0) AS cpa, spend / nullif(new_workers, 0) AS cpd,
       spend / nullif(wad, 0) AS cpwad, spend / nullif(hours, 0) AS cph
FROM agg
