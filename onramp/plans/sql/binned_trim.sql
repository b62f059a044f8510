-- Weekly acquisition rows kept after trimming the top CPA ranks within five spend bins.
WITH r AS (
  SELECT market_id, week, paid_spend, CAST(paid_spend AS DOUBLE) AS x, cpa AS y
  FROM @include(acquisition_cost_weekly) acq
  WHERE paid_spend IS NOT NULL AND cpa IS NOT NULL
),
e AS (
  SELECT market_id, list_sort(list_distinct(quantile_cont(x, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e
  FROM r GROUP BY market_id
),
b AS (
  SELECT r.*, CAST(len(list_filter(list_slice(e.e, 2, len(e.e) - 1), lambda v: v < r.x)) AS INTEGER) AS bin
  FROM r JOIN e USING (market_id)
),
s AS (
  SELECT *, rank() OVER (PARTITION BY market_id, bin ORDER BY y) AS rk,
         count(*) OVER (PARTITION BY market_id, bin, y) AS tie,
         count(*) OVER (PARTITION BY market_id, bin) AS cnt
  FROM b
)
SELECT market_id, week, paid_spend, y AS cpa, bin
FROM s WHERE (rk + (tie - 1) / 2.0) / cnt <= 0.9
