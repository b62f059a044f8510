-- First local time of each identity-check sub-event for applicants past the verification page.
WITH m AS @include(applicant_milestones),
v AS (
  SELECT link,
    min(event_at) FILTER (WHERE event_type = 'inquiry.created') AS inquiry_created,
    min(event_at) FILTER (WHERE event_type = 'inquiry.started') AS inquiry_started,
    min(event_at) FILTER (WHERE event_type = 'document.created') AS document_created,
    min(event_at) FILTER (WHERE event_type = 'document.submitted') AS document_submitted,
    min(event_at) FILTER (WHERE event_type = 'document.processed') AS document_processed,
    min(event_at) FILTER (WHERE event_type = 'document.pending') AS document_pending,
    min(event_at) FILTER (WHERE event_type = 'selfie.created') AS selfie_created,
    min(event_at) FILTER (WHERE event_type = 'selfie.submitted') AS selfie_submitted,
    min(event_at) FILTER (WHERE event_type = 'selfie.processed') AS selfie_processed,
    min(event_at) FILTER (WHERE event_type = 'selfie.errored') AS selfie_errored,
    min(event_at) FILTER (WHERE event_type = 'inquiry.completed') AS inquiry_completed,
    min(event_at) FILTER (WHERE event_type = 'inquiry.failed') AS inquiry_failed,
    min(event_at) FILTER (WHERE event_type = 'inquiry.expired') AS inquiry_expired,
    min(event_at) FILTER (WHERE event_type = 'inquiry.approved') AS inquiry_approved,
    min(event_at) FILTER (WHERE event_type = 'inquiry.declined') AS inquiry_declined
  FROM verification_events
  WHERE template <> 'tpl_sandbox'
  GROUP BY link
)
SELECT m.applicant_id, m.idv_rendered,
  timezone('America/Los_Angeles', timezone('UTC', v.inquiry_created)) AS inquiry_created,
  timezone('America/Los_Angeles', timezone('UTC', v.inquiry_started)) AS inquiry_started,
  timezone('America/Los_Angeles', timezone('UTC', v.document_created)) AS document_created,
  timezone('America/Los_Angeles', timezone('UTC', v.document_submitted)) AS document_submitted,
  timezone('America/Los_Angeles', timezone('UTC', v.document_processed)) AS document_processed,
  timezone('America/Los_Angeles', timezone('UTC', v.document_pending)) AS document_pending,
  timezone('America/Los_Angeles', timezone('UTC', v.selfie_created)) AS selfie_created,
  timezone('America/Los_Angeles', timezone('UTC', v.selfie_submitted)) AS selfie_submitted,
  timezone('America/Los_Angeles', timezone('UTC', v.selfie_processed)) AS selfie_processed,
  timezone('America/Los_Angeles', timezone('UTC', v.selfie_errored)) AS selfie_errored,
  timezone('America/Los_Angeles', timezone('UTC', v.inquiry_completed)) AS inquiry_completed,
  timezone('America/Los_Angeles', timezone('UTC', v.inquiry_failed)) AS inquiry_failed,
  timezone('America/Los_Angeles', timezone('UTC', v.inquiry_expired)) AS inquiry_expired,
  timezone('America/Los_Angeles', timezone('UTC', v.inquiry_approved)) AS inquiry_approved,
  timezone('America/Los_Angeles', timezone('UTC', v.inquiry_declined)) AS inquiry_declined
FROM m LEFT JOIN v ON m.link = v.link
WHERE m.idv_rendered IS NOT NULL
