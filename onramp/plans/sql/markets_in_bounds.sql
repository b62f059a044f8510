-- Markets whose centroid lies in the (unbounded by default) box, with their applicants.
WITH c AS @include(market_centroids)
SELECT c.market_id, c.cx, c.cy,
       CAST(coalesce((SELECT count(DISTINCT applicant_id) FROM applicants a
                      WHERE a.market_id = c.market_id), 0) AS BIGINT) AS applicants
FROM c WHERE c.cx IS NOT NULL AND c.cy IS NOT NULL
