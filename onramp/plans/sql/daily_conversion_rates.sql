-- Pooled step-to-step conversion per day for applicants without a waitlist.
WITH m AS @include(applicant_milestones),
w AS @include(waitlist_flags),
d AS (
  SELECT m.applicant_id, unnest([
    {'i': 0, 'step': 'applied', 'd': applied_date, 'p': applied_date},
    {'i': 1, 'step': 'vehicle_rendered', 'd': CAST(vehicle_rendered AS DATE), 'p': applied_date},
    {'i': 2, 'step': 'vehicle_submitted', 'd': CAST(vehicle_submitted AS DATE), 'p': CAST(vehicle_rendered AS DATE)},
    {'i': 3, 'step': 'idv_rendered', 'd': CAST(idv_rendered AS DATE), 'p': CAST(vehicle_submitted AS DATE)},
    {'i': 4, 'step': 'idv_submitted', 'd': CAST(idv_submitted AS DATE), 'p': CAST(idv_rendered AS DATE)},
    {'i': 5, 'step': 'idv_approved', 'd': CAST(idv_approved AS DATE), 'p': CAST(idv_submitted AS DATE)},
    {'i': 6, 'step': 'bgc_rendered', 'd': CAST(bgc_rendered AS DATE), 'p': CAST(idv_approved AS DATE)},
    {'i': 7, 'step': 'bgc_submitted', 'd': CAST(bgc_submitted AS DATE), 'p': CAST(bgc_rendered AS DATE)},
    {'i': 8, 'step': 'account_activated', 'd': CAST(account_activated AS DATE), 'p': CAST(bgc_submitted AS DATE)},
    {'i': 9, 'step': 'first_job', 'd': CAST(first_job AS DATE), 'p': CAST(account_activated AS DATE)}]) AS s
  FROM m JOIN w USING (applicant_id) WHERE NOT any_waitlist
),
days AS (
  SELECT CAST(unnest(generate_series(min(applied_date), max(applied_date), INTERVAL 1 DAY)) AS DATE) AS day
  FROM applicants
),
c AS (
  SELECT days.day, s.i, s.step, count(*) AS n
  FROM days JOIN d ON s.d BETWEEN day AND day + 1 AND s.p BETWEEN day AND day + 1
    AND (s.step NOT IN ('idv_rendered', 'first_job') OR s.d = day)
  GROUP BY days.day, s.i, s.step
),
pairs AS (
  SELECT i - 1 AS a, i AS b FROM range(1, 8) r(i) UNION ALL VALUES (0, 8), (0, 9)
),
names AS (SELECT DISTINCT s.i AS i, s.step AS step FROM d)
SELECT days.day, na.step || '_to_' || nb.step AS metric,
       coalesce(cb.n, 0) AS numerator, coalesce(ca.n, 0) AS denominator,
       CASE WHEN coalesce(ca.n, 0) = 0 THEN 0.0 ELSE coalesce(cb.n, 0) / ca.n END AS value
FROM days CROSS JOIN pairs
JOIN names na ON na.i = pairs.a JOIN names nb ON nb.i = pairs.b
LEFT JOIN c ca ON ca.day = days.day AND ca.i = pairs.a
LEFT JOIN c cb ON cb.day = days.day AND cb.i = pairs.b
