-- Gap of each segment summary metric from the 'other' segment.
WITH s AS @include(segment_shift_summary),
l AS (
  UNPIVOT s ON assigned_share, accepted_share, completed_share, mean_wait, median_wait, p90_wait
  INTO NAME metric VALUE value
),
b AS (SELECT metric, value AS base_value FROM l WHERE segment = 'other'),
d AS (
  SELECT l.segment, l.metric, l.value, b.base_value, l.value - b.base_value AS diff,
         CASE WHEN l.metric LIKE '%\_share' ESCAPE '\' THEN (l.value - b.base_value) * 100.0 END AS points,
         CASE WHEN b.base_value = 0 THEN NULL
              ELSE (l.value - b.base_value) / b.base_value * 100.0 END AS pct
  FROM l LEFT JOIN b ON l.metric = b.metric
  WHERE l.segment <> 'other'
)
SELECT segment, metric, value, base_value, diff, points, pct,
       coalesce(abs(pct) >= 10, false)
       OR (metric LIKE '%\_share' ESCAPE '\' AND coalesce(abs(points) >= 5, false)) AS material
FROM d
