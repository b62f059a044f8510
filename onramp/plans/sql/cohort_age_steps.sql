-- Milestones reached per week, split by how long before that week the applicant
-- applied; an applicant counts only in the weeks its own milestones fall in.
WITH m AS @include(applicant_milestones),
a AS (
  SELECT m.*, ap.market_id FROM m JOIN applicants ap USING (applicant_id)
),
w AS (
  SELECT DISTINCT applicant_id, CAST(wk AS DATE) AS week
  FROM (SELECT applicant_id, date_trunc('week', vehicle_rendered) AS wk FROM a
        UNION ALL SELECT applicant_id, date_trunc('week', vehicle_submitted) FROM a
        UNION ALL SELECT applicant_id, date_trunc('week', idv_rendered) FROM a
        UNION ALL SELECT applicant_id, date_trunc('week', idv_submitted) FROM a
        UNION ALL SELECT applicant_id, date_trunc('week', idv_approved) FROM a
        UNION ALL SELECT applicant_id, date_trunc('week', bgc_rendered) FROM a
        UNION ALL SELECT applicant_id, date_trunc('week', bgc_submitted) FROM a
        UNION ALL SELECT applicant_id, date_trunc('week', account_activated) FROM a
        UNION ALL SELECT applicant_id, date_trunc('week', first_shift_check_in) FROM a)
  WHERE wk IS NOT NULL
),
x AS (
  SELECT w.week, a.*,
         CASE WHEN CAST(a.first_job AS DATE) < w.week THEN 'unmapped'
              WHEN a.applied_date > w.week + 6 THEN 'applied_later'
              WHEN a.applied_date >= w.week THEN 'applied_this_week'
              WHEN a.applied_date >= w.week - 30 THEN 'applied_1_30d'
              WHEN a.applied_date >= w.week - 180 THEN 'applied_31_180d'
              ELSE 'applied_180d_plus' END AS cohort_age
  FROM w JOIN a USING (applicant_id)
  WHERE w.week <= (SELECT max(applied_date) + 1 FROM applicants)
)
SELECT week, cohort_age, market_id, count(*) AS active_applicants,
  count(*) FILTER (WHERE date_trunc('week', vehicle_rendered) = week) AS vehicle_rendered,
  count(*) FILTER (WHERE date_trunc('week', vehicle_submitted) = week) AS vehicle_submitted,
  count(*) FILTER (WHERE date_trunc('week', idv_rendered) = week) AS idv_rendered,
  count(*) FILTER (WHERE date_trunc('week', idv_submitted) = week) AS idv_submitted,
  count(*) FILTER (WHERE date_trunc('week', idv_approved) = week) AS idv_approved,
  count(*) FILTER (WHERE date_trunc('week', bgc_rendered) = week) AS bgc_rendered,
  count(*) FILTER (WHERE date_trunc('week', bgc_submitted) = week) AS bgc_submitted,
  count(*) FILTER (WHERE date_trunc('week', account_activated) = week) AS account_activated,
  count(*) FILTER (WHERE date_trunc('week', first_shift_check_in) = week) AS first_shift_check_in
FROM x GROUP BY week, cohort_age, market_id
