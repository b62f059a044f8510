-- Monthly market activity in the long publishing layout, stamped with the run date.
WITH a AS @include(regional_monthly_activity),
n AS (SELECT a.*, m.name AS geo_value FROM a LEFT JOIN markets m USING (market_id)),
l AS (
  SELECT geo_value, month, 'applicants' AS dataset,
         'Distinct applicants who applied in the month, by applicant market.' AS description,
         applicants AS value FROM n
  UNION ALL
  SELECT geo_value, month, 'deliveries',
         'Valid deliveries in the month, placed by store location.', deliveries FROM n
  UNION ALL
  SELECT geo_value, month, 'active_workers',
         'Distinct workers with a valid delivery in the month, by store location.',
         active_workers FROM n
)
SELECT current_date AS as_of, dataset, description, 'market' AS geo_split, geo_value,
       'all' AS category, month AS period, CAST(value AS BIGINT) AS value
FROM l
