-- Minutes from check-in to the first offer, bucketed, with wait statistics.
WITH f AS (SELECT shift_id, min(created_at) AS first_offer FROM assignments GROUP BY shift_id),
w AS (
  SELECT CASE WHEN s.is_first THEN 'first' ELSE 'other' END AS segment, f.first_offer,
         date_diff('minute', date_trunc('minute', s.check_in),
                   date_trunc('minute', f.first_offer)) AS wait
  FROM shifts s LEFT JOIN f ON s.shift_id = f.shift_id
), b AS (
  SELECT *, CASE WHEN first_offer IS NULL THEN 'none' WHEN wait <= 5 THEN 'le5'
                 WHEN wait <= 15 THEN 'le15' WHEN wait <= 30 THEN 'le30' ELSE 'gt30' END AS bucket
  FROM w
), stats AS (
  SELECT segment, count(*) AS total,
         avg(CASE WHEN first_offer IS NOT NULL THEN wait END) AS mean_wait,
         quantile_cont(CASE WHEN first_offer IS NOT NULL THEN wait END, 0.5) AS p50,
         quantile_cont(CASE WHEN first_offer IS NOT NULL THEN wait END, 0.75) AS p75,
         quantile_cont(CASE WHEN first_offer IS NOT NULL THEN wait END, 0.9) AS p90
  FROM b GROUP BY 1
)
SELECT b.segment, b.bucket, count(*) AS shifts, count(*) / any_value(st.total) AS share,
       any_value(st.mean_wait) AS mean_wait, any_value(st.p50) AS p50,
       any_value(st.p75) AS p75, any_value(st.p90) AS p90
FROM b JOIN stats st ON b.segment = st.segment
GROUP BY 1, 2
