-- Weekly identity-check sub-step funnel per market from the sub-step timeline.
WITH t AS (
  SELECT v.*, a.market_id, CAST(date_trunc('week', v.idv_rendered) AS DATE) AS week
  FROM @include(verification_substep_timeline) v JOIN applicants a USING (applicant_id)
)
SELECT week, market_id, count(*) AS gate,
  count(inquiry_created) AS inquiry_created, count(inquiry_started) AS inquiry_started,
  count(document_created) AS document_created, count(document_submitted) AS document_submitted,
  count(document_processed) AS document_processed, count(document_pending) AS document_pending,
  count(selfie_created) AS selfie_created, count(selfie_submitted) AS selfie_submitted,
  count(selfie_processed) AS selfie_processed, count(selfie_errored) AS selfie_errored,
  count(inquiry_completed) AS inquiry_completed, count(inquiry_failed) AS inquiry_failed,
  count(inquiry_expired) AS inquiry_expired, count(inquiry_approved) AS inquiry_approved,
  count(inquiry_declined) AS inquiry_declined,
  median(CAST(date_diff('minute', date_trunc('minute', idv_rendered), date_trunc('minute', inquiry_completed)) AS DOUBLE))
    FILTER (WHERE inquiry_completed IS NOT NULL
            AND date_diff('minute', date_trunc('minute', idv_rendered), date_trunc('minute', inquiry_completed)) >= 0)
    AS median_minutes_to_completed,
  median(CAST(date_diff('minute', date_trunc('minute', idv_rendered), date_trunc('minute', inquiry_approved)) AS DOUBLE))
    FILTER (WHERE inquiry_approved IS NOT NULL
            AND date_diff('minute', date_trunc('minute', idv_rendered), date_trunc('minute', inquiry_approved)) >= 0)
    AS median_minutes_to_approved
FROM t GROUP BY week, market_id
