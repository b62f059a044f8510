-- Pooled conversion rates per complete application week, non-waitlisted applicants.
WITH f AS @include(weekly_step_funnel),
as_of AS (SELECT max(applied_date) + 1 AS d FROM applicants),
t AS (
  SELECT week,
         CAST(sum(applicants) AS BIGINT) AS applicants,
         CAST(sum(vehicle_submitted) AS BIGINT) AS vs, CAST(sum(idv_rendered) AS BIGINT) AS ir,
         CAST(sum(idv_submitted) AS BIGINT) AS isub, CAST(sum(idv_approved) AS BIGINT) AS ia,
         CAST(sum(bgc_rendered) AS BIGINT) AS br, CAST(sum(bgc_submitted) AS BIGINT) AS bs,
         CAST(sum(account_activated) AS BIGINT) AS aa, CAST(sum(first_shift_check_in) AS BIGINT) AS fs
  FROM f, as_of
  WHERE NOT any_waitlist AND week < date_trunc('week', as_of.d)
  GROUP BY week
),
l AS (
  SELECT week, 'applied_to_vehicle_submitted' AS metric, vs AS numerator, applicants AS denominator FROM t
  UNION ALL SELECT week, 'vehicle_submitted_to_idv_rendered', ir, vs FROM t
  UNION ALL SELECT week, 'idv_rendered_to_idv_submitted', isub, ir FROM t
  UNION ALL SELECT week, 'idv_submitted_to_idv_approved', ia, isub FROM t
  UNION ALL SELECT week, 'idv_approved_to_bgc_rendered', br, ia FROM t
  UNION ALL SELECT week, 'bgc_rendered_to_bgc_submitted', bs, br FROM t
  UNION ALL SELECT week, 'bgc_submitted_to_account_activated', aa, bs FROM t
  UNION ALL SELECT week, 'account_activated_to_first_shift_check_in', fs, aa FROM t
  UNION ALL SELECT week, 'applied_to_first_shift', fs, applicants FROM t
)
SELECT week, metric, numerator, denominator,
       CASE WHEN denominator = 0 THEN 0.0 ELSE numerator / denominator END AS value
FROM l
