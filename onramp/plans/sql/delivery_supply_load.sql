-- Workers on shift and other open deliveries in the market when each delivery was ordered.
SELECT d.delivery_id, d.market_id, d.created_at, w.workers, o.open_deliveries,
       CASE WHEN w.workers > 0 THEN o.open_deliveries / w.workers END AS load
FROM deliveries d
JOIN (SELECT d.delivery_id, count(DISTINCT s.worker_id) AS workers
      FROM deliveries d LEFT JOIN shifts s
        ON s.market_id = d.market_id AND s.check_in <= d.created_at AND d.created_at < s.check_out
      GROUP BY d.delivery_id) w USING (delivery_id)
JOIN (SELECT d.delivery_id, count(e.delivery_id) AS open_deliveries
      FROM deliveries d LEFT JOIN deliveries e
        ON e.market_id = d.market_id AND e.delivery_id <> d.delivery_id
       AND e.created_at <= d.created_at AND d.created_at < e.delivered_at
      GROUP BY d.delivery_id) o USING (delivery_id)
