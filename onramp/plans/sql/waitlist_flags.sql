-- Applicants put on a waitlist step during onboarding.
WITH w AS (
  SELECT link,
         bool_or(waitlist_step = 'WAITLIST_AFTER_VEHICLE') AS after_vehicle,
         bool_or(waitlist_step = 'WAITLIST_BEFORE_BGC') AS before_bgc,
         bool_or(waitlist_step NOT IN ('WAITLIST_AFTER_VEHICLE', 'WAITLIST_BEFORE_BGC')) AS other
  FROM step_events WHERE link IS NOT NULL AND waitlist_step IS NOT NULL GROUP BY link
)
SELECT a.applicant_id,
       coalesce(w.after_vehicle, false) AS waitlist_after_vehicle,
       coalesce(w.before_bgc, false) AS waitlist_before_bgc,
       coalesce(w.other, false) AS waitlist_other,
       coalesce(w.after_vehicle, false) OR coalesce(w.before_bgc, false)
         OR coalesce(w.other, false) AS any_waitlist
FROM applicants a LEFT JOIN w ON a.link = w.link
