-- Marginal cost of each outcome between consecutive scenarios of a market.
WITH latest AS (
  SELECT * FROM forecast_cube WHERE created_at = (SELECT max(created_at) FROM forecast_cube)
), weekly AS (
  SELECT market_id, scenario, active_week, avg(spending) AS spend,
         sum(applicants) AS applicants, sum(new_workers) AS new_workers,
         sum(wad) AS wad, sum(hours) AS hours
  FROM latest WHERE horizon_spend = 0 AND horizon_conv <= 2
  GROUP BY 1, 2, 3
), r AS (
  SELECT market_id, scenario, avg(spend) AS spend, avg(applicants) AS applicants,
         avg(new_workers) AS new_workers, avg(wad) AS wad, avg(hours) AS hours
  FROM weekly WHERE spend <> 0 GROUP BY 1, 2
), l AS (
  SELECT *,
    spend - lag(spend) OVER w AS ds,
    applicants - lag(applicants) OVER w AS da,
    new_workers - lag(new_workers) OVER w AS dn,
    wad - lag(wad) OVER w AS dw,
    hours - lag(hours) OVER w AS dh
  FROM r WINDOW w AS (PARTITION BY market_id ORDER BY spend, scenario)
)
SELECT market_id, scenario, spend,
       ds / nullif(da, 0) AS m_applicants, ds / nullif(dn, 0) AS m_new_workers,
       ds / nullif(dw, 0) AS m_wad, ds / nullif(dh, 0) AS m_hours,
       spend / nullif(new_workers, 0) AS avg_new_workers
FROM l
