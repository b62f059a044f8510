-- Stores strictly inside each market polygon (inside the outer ring, in no hole,
-- on no edge), as a sorted list of ids per market.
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
  SELECT market_id, ri, pts[i].x AS x1, pts[i].y AS y1, pts[i + 1].x AS x2, pts[i + 1].y AS y2
  FROM (SELECT market_id, ri, pts, unnest(range(1, len(pts))) AS i FROM c)
),
s AS (
  SELECT store_id, x, y FROM stores
  WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
),
bb AS (
  SELECT market_id, min(x1) AS xmin, max(x1) AS xmax, min(y1) AS ymin, max(y1) AS ymax
  FROM e WHERE ri = 1 GROUP BY market_id
),
cand AS (
  SELECT bb.market_id, s.store_id, s.x, s.y
  FROM s JOIN bb ON s.x BETWEEN bb.xmin AND bb.xmax AND s.y BETWEEN bb.ymin AND bb.ymax
),
t AS (
  SELECT cand.market_id, cand.store_id, e.ri,
         sum(CASE WHEN (e.y1 > cand.y) <> (e.y2 > cand.y)
                   AND cand.x < (e.x2 - e.x1) * (cand.y - e.y1) / (e.y2 - e.y1) + e.x1
                  THEN 1 ELSE 0 END) AS crossings,
         bool_or((e.x2 - e.x1) * (cand.y - e.y1) - (e.y2 - e.y1) * (cand.x - e.x1) = 0
                 AND cand.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND cand.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM cand JOIN e ON e.market_id = cand.market_id
  GROUP BY cand.market_id, cand.store_id, e.ri
),
inside AS (
  SELECT market_id, store_id FROM t GROUP BY market_id, store_id
  HAVING NOT bool_or(on_edge) AND bool_or(ri = 1 AND crossings % 2 = 1)
     AND NOT bool_or(ri > 1 AND crossings % 2 = 1)
)
SELECT market_id, count(*) AS stores, list_sort(list(store_id)) AS store_ids
FROM inside GROUP BY market_id
