-- Per local day and market: applicants reaching a milestone that day or the next,
-- with its predecessor in the same two-day window.
WITH m AS @include(applicant_milestones),
d AS (
  SELECT m.applicant_id, a.market_id, m.applied_date,
         CAST(vehicle_rendered AS DATE) AS vr, CAST(vehicle_submitted AS DATE) AS vs,
         CAST(idv_rendered AS DATE) AS ir, CAST(idv_submitted AS DATE) AS isub,
         CAST(bgc_rendered AS DATE) AS br, CAST(bgc_submitted AS DATE) AS bs,
         CAST(account_activated AS DATE) AS aa, CAST(first_shift_check_in AS DATE) AS fs
  FROM m JOIN applicants a USING (applicant_id)
),
days AS (
  SELECT DISTINCT market_id, applied_date AS day FROM d
  UNION SELECT market_id, vs FROM d WHERE vs IS NOT NULL
  UNION SELECT market_id, vs - 1 FROM d WHERE vs IS NOT NULL
  UNION SELECT market_id, isub FROM d WHERE isub IS NOT NULL
  UNION SELECT market_id, isub - 1 FROM d WHERE isub IS NOT NULL
  UNION SELECT market_id, bs FROM d WHERE bs IS NOT NULL
  UNION SELECT market_id, bs - 1 FROM d WHERE bs IS NOT NULL
  UNION SELECT market_id, fs FROM d WHERE fs IS NOT NULL
  UNION SELECT market_id, fs - 1 FROM d WHERE fs IS NOT NULL
),
c AS (
  SELECT days.day, days.market_id,
    count(*) FILTER (WHERE d.applied_date = days.day) AS applied,
    count(*) FILTER (WHERE d.vs BETWEEN days.day AND days.day + 1
                       AND d.vr BETWEEN days.day AND days.day + 1) AS vehicle_submitted,
    count(*) FILTER (WHERE d.isub BETWEEN days.day AND days.day + 1
                       AND d.ir BETWEEN days.day AND days.day + 1) AS idv_submitted,
    count(*) FILTER (WHERE d.bs BETWEEN days.day AND days.day + 1
                       AND d.br BETWEEN days.day AND days.day + 1) AS bgc_submitted,
    count(*) FILTER (WHERE d.fs BETWEEN days.day AND days.day + 1
                       AND d.aa BETWEEN days.day AND days.day + 1) AS first_shift_check_in
  FROM days JOIN d ON d.market_id = days.market_id
   AND (d.applied_date = days.day
        OR d.vs BETWEEN days.day AND days.day + 1 OR d.isub BETWEEN days.day AND days.day + 1
        OR d.bs BETWEEN days.day AND days.day + 1 OR d.fs BETWEEN days.day AND days.day + 1)
  GROUP BY days.day, days.market_id
)
SELECT day, market_id, applied, vehicle_submitted, idv_submitted, bgc_submitted,
       first_shift_check_in,
       CASE WHEN applied = 0 THEN 0.0 ELSE first_shift_check_in / applied END
         AS rate_first_shift_check_in
FROM c
WHERE applied > 0 OR vehicle_submitted > 0 OR idv_submitted > 0 OR bgc_submitted > 0
   OR first_shift_check_in > 0
