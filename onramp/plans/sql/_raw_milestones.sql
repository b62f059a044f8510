-- Raw (not backfilled) local milestone times per applicant, with device and version.
WITH s AS (
  SELECT link,
         min(CASE WHEN step = 'vehicle_rendered' THEN event_at END) AS vr,
         min(CASE WHEN step = 'vehicle_submitted' THEN event_at END) AS vs,
         min(CASE WHEN step = 'idv_rendered' THEN event_at END) AS ir,
         min(CASE WHEN step = 'idv_submitted' THEN event_at END) AS isub,
         min(CASE WHEN step = 'bgc_rendered' THEN event_at END) AS br,
         coalesce(min(CASE WHEN step = 'bgc_submitted' THEN event_at END),
                  min(CASE WHEN step = 'bgc_submitted_intl' THEN event_at END)) AS bs,
         min(CASE WHEN step = 'account_activated' THEN event_at END) AS aa
  FROM step_events WHERE link IS NOT NULL GROUP BY link
), d AS (
  SELECT link,
         first(os ORDER BY event_at, os) AS os_first,
         first(os ORDER BY event_at DESC, os DESC) AS os_last,
         first(app_version ORDER BY event_at, app_version NULLS FIRST) AS v_first,
         first(app_version ORDER BY event_at DESC, app_version DESC NULLS LAST) AS v_last
  FROM step_events
  WHERE step = 'vehicle_submitted' AND link IS NOT NULL AND os IS NOT NULL
  GROUP BY link
), v AS (
  SELECT link,
         CASE WHEN first(status ORDER BY event_at DESC, status DESC NULLS LAST) = 'approved'
              THEN max(event_at) END AS approved_at
  FROM verification_events
  WHERE link IS NOT NULL AND template <> 'tpl_sandbox'
  GROUP BY link
), f AS (
  SELECT worker_id, min(check_in) AS first_in FROM shifts GROUP BY worker_id
), raw AS (
  SELECT a.applicant_id, a.worker_id, a.link, a.applied_date,
         CASE WHEN d.link IS NULL THEN NULL
              WHEN d.os_first = 'iOS' OR d.os_last = 'iOS' THEN 'iOS'
              WHEN d.os_first = 'Android' AND d.os_last = 'Android' THEN 'Android'
              ELSE d.os_first || '-' || d.os_last END AS device_type,
         CASE WHEN d.link IS NULL THEN NULL
              WHEN d.v_first = d.v_last THEN d.v_last
              ELSE d.v_first || '-' || d.v_last END AS app_version,
         timezone('America/Los_Angeles', timezone('UTC', s.vr)) AS vr,
         timezone('America/Los_Angeles', timezone('UTC', s.vs)) AS vs,
         timezone('America/Los_Angeles', timezone('UTC', s.ir)) AS ir,
         timezone('America/Los_Angeles', timezone('UTC', s.isub)) AS isub,
         timezone('America/Los_Angeles', timezone('UTC', v.approved_at)) AS ia,
         timezone('America/Los_Angeles', timezone('UTC', s.br)) AS br,
         timezone('America/Los_Angeles', timezone('UTC', s.bs)) AS bs,
         timezone('America/Los_Angeles', timezone('UTC', s.aa)) AS aa,
         timezone('America/Los_Angeles', timezone('UTC', f.first_in)) AS fs,
         CAST(a.first_job_date AS TIMESTAMP) AS fj
  FROM applicants a
  LEFT JOIN s ON a.link = s.link
  LEFT JOIN d ON a.link = d.link
  LEFT JOIN v ON a.link = v.link
  LEFT JOIN f ON a.worker_id = f.worker_id
)
SELECT * FROM raw
