-- Sign-ups and first jobs per market, age band and month, duplicate applications left out.
WITH a AS (
  SELECT market_id, CAST(date_trunc('month', applied_date) AS DATE) AS applied,
         CAST(date_trunc('month', first_job_date) AS DATE) AS started,
         CASE WHEN age >= 65 THEN '65+' WHEN age >= 45 THEN '45-64' WHEN age >= 25 THEN '25-44'
              WHEN age >= 18 THEN '18-24' ELSE 'unknown' END AS band
  FROM applicants
  WHERE phone IS NULL OR applied_date = (SELECT min(b.applied_date) FROM applicants b WHERE b.phone = applicants.phone)
), grid AS (
  SELECT market_id, band, CAST(month AS DATE) AS month
  FROM (SELECT DISTINCT market_id FROM a),
       (VALUES ('18-24', 'population_18_24'), ('25-44', 'population_25_44'), ('45-64', 'population_45_64'),
               ('65+', 'population_65plus'), ('unknown', NULL)) b(band, indicator),
       (SELECT unnest(generate_series(min(applied), max(applied), INTERVAL 1 MONTH)) AS month FROM a)
), g AS (
  SELECT grid.*, (SELECT count(*) FROM a WHERE a.market_id = grid.market_id AND a.band = grid.band
                    AND a.applied = grid.month) AS signups,
         (SELECT count(*) FROM a WHERE a.market_id = grid.market_id AND a.band = grid.band
            AND a.started = grid.month) AS first_jobs
  FROM grid
), people AS (
  SELECT area, indicator, arg_max(value, month) AS population
  FROM regional_indicators WHERE value IS NOT NULL GROUP BY ALL
)
SELECT g.market_id, g.band, g.month, signups, first_jobs,
       sum(signups) OVER w AS cum_signups, sum(first_jobs) OVER w AS cum_first_jobs, population,
       sum(signups) OVER w / nullif(population, 0) AS share
FROM g LEFT JOIN markets m ON m.market_id = g.market_id
LEFT JOIN people p ON p.area = m.name
  AND p.indicator = 'population_' || replace(replace(g.band, '-', '_'), '+', 'plus')
WINDOW w AS (PARTITION BY g.market_id, g.band ORDER BY g.month)
