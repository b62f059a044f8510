-- Basic and strict risk labels from account-linkage signals (threshold 3).
SELECT a.applicant_id, l.continent,
       CASE WHEN coalesce(l.deactivated_email = 1 OR l.deactivated_phone = 1
                          OR l.deactivated_licence = 1 OR l.deactivated_id = 1, false)
            THEN 'bad' ELSE 'good' END AS basic_risk,
       CASE WHEN coalesce(l.deactivated_email = 1, false) OR coalesce(l.deactivated_phone = 1, false)
              OR coalesce(l.deactivated_licence = 1, false) OR coalesce(l.deactivated_id = 1, false)
              OR coalesce(l.shared_email_count >= 3, false) OR coalesce(l.shared_phone_count >= 3, false)
              OR coalesce(l.shared_licence_count >= 3, false) OR coalesce(l.shared_id_count >= 3, false)
            THEN 'bad' ELSE 'good' END AS strict_risk
FROM applicants a LEFT JOIN linkage l ON a.applicant_id = l.applicant_id
