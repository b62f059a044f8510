-- Applicants per application week and dimensions, and how many of them reached
-- each milestone (local date) within that same Monday-to-Sunday week.
WITH m AS @include(applicant_milestones),
phones AS (
  SELECT phone, min(applied_date) AS first_applied_date
  FROM applicants WHERE phone IS NOT NULL GROUP BY phone
),
p AS (
  SELECT m.*, a.market_id,
         coalesce(a.applied_date > ph.first_applied_date, false) AS is_duplicate,
         r.basic_risk, w.any_waitlist,
         date_trunc('week', a.applied_date) AS wk
  FROM m
  JOIN applicants a USING (applicant_id)
  LEFT JOIN phones ph ON a.phone = ph.phone
  JOIN @include(applicant_risk_flags) r USING (applicant_id)
  JOIN @include(waitlist_flags) w USING (applicant_id)
),
as_of AS (SELECT max(applied_date) + 1 AS d FROM applicants)
SELECT CAST(wk AS DATE) AS week, market_id, device_type, basic_risk, is_duplicate, any_waitlist,
       count(*) AS applicants,
       CAST(sum(CASE WHEN date_trunc('week', vehicle_rendered) = wk THEN 1 ELSE 0 END) AS BIGINT) AS vehicle_rendered,
       CAST(sum(CASE WHEN date_trunc('week', vehicle_submitted) = wk THEN 1 ELSE 0 END) AS BIGINT) AS vehicle_submitted,
       CAST(sum(CASE WHEN date_trunc('week', idv_rendered) = wk THEN 1 ELSE 0 END) AS BIGINT) AS idv_rendered,
       CAST(sum(CASE WHEN date_trunc('week', idv_submitted) = wk THEN 1 ELSE 0 END) AS BIGINT) AS idv_submitted,
       CAST(sum(CASE WHEN date_trunc('week', idv_approved) = wk THEN 1 ELSE 0 END) AS BIGINT) AS idv_approved,
       CAST(sum(CASE WHEN date_trunc('week', bgc_rendered) = wk THEN 1 ELSE 0 END) AS BIGINT) AS bgc_rendered,
       CAST(sum(CASE WHEN date_trunc('week', bgc_submitted) = wk THEN 1 ELSE 0 END) AS BIGINT) AS bgc_submitted,
       CAST(sum(CASE WHEN date_trunc('week', account_activated) = wk THEN 1 ELSE 0 END) AS BIGINT) AS account_activated,
       CAST(sum(CASE WHEN date_trunc('week', first_shift_check_in) = wk THEN 1 ELSE 0 END) AS BIGINT) AS first_shift_check_in
FROM p, as_of
WHERE wk <= as_of.d
GROUP BY ALL
