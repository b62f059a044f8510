-- Applications whose phone already applied on an earlier date.
WITH phones AS (
  SELECT phone, min(applied_date) AS first_applied_date, count(*) AS phone_applicants
  FROM applicants WHERE phone IS NOT NULL GROUP BY phone
)
SELECT a.applicant_id, a.phone, p.first_applied_date, p.phone_applicants,
       coalesce(a.applied_date > p.first_applied_date, false) AS is_duplicate
FROM applicants a LEFT JOIN phones p ON a.phone = p.phone
