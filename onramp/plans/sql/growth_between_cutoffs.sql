-- Cumulative applicants a year before and at the last application date, largest 100 markets.
WITH d AS (SELECT max(applied_date) AS d2, max(applied_date) - 365 AS d1 FROM applicants),
c AS (
  SELECT market_id,
         count(DISTINCT applicant_id) FILTER (WHERE applied_date <= d.d1) AS at_d1,
         count(DISTINCT applicant_id) FILTER (WHERE applied_date <= d.d2) AS at_d2
  FROM applicants, d GROUP BY market_id
),
r AS (
  SELECT market_id, age18plus,
         CAST(row_number() OVER (ORDER BY age18plus DESC, market_id) AS INTEGER) AS rank
  FROM markets
)
SELECT r.market_id, r.rank,
       CAST(coalesce(c.at_d1, 0) AS BIGINT) AS at_d1, CAST(coalesce(c.at_d2, 0) AS BIGINT) AS at_d2,
       CAST(coalesce(c.at_d2, 0) - coalesce(c.at_d1, 0) AS BIGINT) AS growth,
       CASE WHEN coalesce(c.at_d1, 0) = 0 THEN NULL
            ELSE (coalesce(c.at_d2, 0) - coalesce(c.at_d1, 0)) / c.at_d1 END AS growth_pct,
       CASE WHEN r.age18plus = 0 THEN NULL ELSE coalesce(c.at_d2, 0) / r.age18plus END AS share
FROM r LEFT JOIN c USING (market_id)
WHERE r.rank <= 100
