-- Device family and app version from the first and last vehicle submissions.
WITH e AS (
  SELECT link,
         first(os ORDER BY event_at, os) AS os_first,
         first(os ORDER BY event_at DESC, os DESC) AS os_last,
         first(app_version ORDER BY event_at, app_version NULLS FIRST) AS v_first,
         first(app_version ORDER BY event_at DESC, app_version DESC NULLS LAST) AS v_last
  FROM step_events
  WHERE step = 'vehicle_submitted' AND link IS NOT NULL AND os IS NOT NULL
  GROUP BY link
)
SELECT link, os_first, os_last,
       CASE WHEN os_first = 'iOS' OR os_last = 'iOS' THEN 'iOS'
            WHEN os_first = 'Android' AND os_last = 'Android' THEN 'Android'
            ELSE os_first || '-' || os_last END AS device_type,
       CASE WHEN v_first = v_last THEN v_last ELSE v_first || '-' || v_last END AS app_version
FROM e
