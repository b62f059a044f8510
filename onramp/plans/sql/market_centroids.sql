-- Planar area and area-weighted centroid of each market polygon, holes subtracted.
WITH r AS (
  SELECT market_id, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ri FROM markets
),
c AS (
  SELECT market_id, ri,
         CASE WHEN len(ring) = 0 OR ring[1] = ring[len(ring)] THEN ring
              ELSE list_append(ring, ring[1]) END AS pts
  FROM r
),
e AS (
  SELECT market_id, ri, pts, unnest(range(1, len(pts))) AS i FROM c
),
m AS (
  SELECT market_id, ri,
         sum(pts[i].x * pts[i + 1].y - pts[i + 1].x * pts[i].y) AS a2,
         sum((pts[i].x + pts[i + 1].x) * (pts[i].x * pts[i + 1].y - pts[i + 1].x * pts[i].y)) AS cx6,
         sum((pts[i].y + pts[i + 1].y) * (pts[i].x * pts[i + 1].y - pts[i + 1].x * pts[i].y)) AS cy6
  FROM e GROUP BY market_id, ri
),
w AS (
  SELECT market_id, (CASE WHEN ri = 1 THEN 1.0 ELSE -1.0 END) * abs(a2) / 2.0 AS w,
         CASE WHEN a2 <> 0 THEN cx6 / (3.0 * a2) END AS cx,
         CASE WHEN a2 <> 0 THEN cy6 / (3.0 * a2) END AS cy
  FROM m
),
t AS (
  SELECT market_id, sum(w) AS area, sum(w * coalesce(cx, 0.0)) AS wx, sum(w * coalesce(cy, 0.0)) AS wy
  FROM w GROUP BY market_id
)
SELECT k.market_id, t.area,
       CASE WHEN t.area <> 0 THEN t.wx / t.area END AS cx,
       CASE WHEN t.area <> 0 THEN t.wy / t.area END AS cy
FROM markets k LEFT JOIN t ON k.market_id = t.market_id
