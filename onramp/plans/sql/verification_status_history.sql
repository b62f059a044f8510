-- First and last verification status per link over allowed templates.
SELECT link,
       first(status ORDER BY event_at, status NULLS FIRST) AS first_status,
       min(event_at) AS first_at,
       first(status ORDER BY event_at DESC, status DESC NULLS LAST) AS last_status,
       max(event_at) AS last_at,
       min(CASE WHEN status = 'approved' THEN event_at END) AS first_approved_at,
       min(CASE WHEN status = 'declined' THEN event_at END) AS first_declined_at,
       CASE WHEN first(status ORDER BY event_at DESC, status DESC NULLS LAST) = 'approved'
            THEN max(event_at) END AS approved_at
FROM verification_events
WHERE link IS NOT NULL AND template <> 'tpl_sandbox'
GROUP BY link
