-- Activity per market and month beside the indicators of exactly that month.
WITH p AS (
  SELECT a.market_id, a.month, a.applicants, a.deliveries, a.deliveries / nullif(m.age18plus, 0) AS density,
         (SELECT max(value) FROM regional_indicators i WHERE i.indicator = 'unemployment_rate'
            AND i.month = a.month AND regexp_replace(i.area, ' MSA$', '') = m.name) AS unemployment,
         s.cpi, s.minimum_wage
  FROM @include(zip_market_activity) a JOIN markets m ON m.market_id = a.market_id
  LEFT JOIN (
    SELECT z.market_id, i.month, max(value) FILTER (indicator = 'cpi') AS cpi,
           max(value) FILTER (indicator = 'minimum_wage') AS minimum_wage
    FROM (SELECT DISTINCT coalesce(override_id, market_id) AS market_id, state FROM zip_crosswalk) z
    JOIN regional_indicators i ON i.area = z.state GROUP BY ALL
  ) s ON s.market_id = a.market_id AND s.month = a.month
)
SELECT p.*, p.applicants / nullif(q.applicants, 0) - 1 AS yoy_applicants,
       p.unemployment / nullif(q.unemployment, 0) - 1 AS yoy_unemployment,
       p.cpi / nullif(q.cpi, 0) - 1 AS yoy_cpi,
       p.minimum_wage / nullif(q.minimum_wage, 0) - 1 AS yoy_minimum_wage,
       p.density / nullif(q.density, 0) - 1 AS yoy_density
FROM p LEFT JOIN p q ON q.market_id = p.market_id AND q.month + INTERVAL 1 YEAR = p.month
