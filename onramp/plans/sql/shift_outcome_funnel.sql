-- The first stage each shift failed, with unassignment reasons, order value and pay rate.
WITH o AS (SELECT DISTINCT * FROM assignments),
po AS (
  SELECT shift_id, count(*) AS offers, count(accepted_at) AS accepted,
         list_sort(list_distinct(list(lower(trim(reason)))
           FILTER (WHERE unassigned_at IS NOT NULL AND reason IS NOT NULL))) AS reasons
  FROM o GROUP BY shift_id
),
taken AS (
  SELECT DISTINCT shift_id, delivery_id FROM o
  WHERE accepted_at IS NOT NULL AND delivery_id IS NOT NULL
),
done AS (
  SELECT t.shift_id, count(*) AS completed, sum(d.subtotal_cents) / 100.0 AS order_value,
         list_sort(list_distinct(list(s.name) FILTER (WHERE NOT coalesce(s.is_test, false)
                                                     AND s.name IS NOT NULL))) AS stores
  FROM taken t JOIN deliveries d ON t.delivery_id = d.delivery_id
  LEFT JOIN stores s ON d.store_id = s.store_id
  WHERE d.delivered_at IS NOT NULL AND d.is_valid
  GROUP BY t.shift_id
)
SELECT s.shift_id, s.worker_id,
       CAST(coalesce(po.offers, 0) AS BIGINT) AS offers,
       CAST(coalesce(po.accepted, 0) AS BIGINT) AS accepted,
       CAST(coalesce(done.completed, 0) AS BIGINT) AS completed,
       CASE WHEN coalesce(po.offers, 0) = 0 THEN 'no_assignment'
            WHEN coalesce(po.accepted, 0) = 0 THEN 'no_acceptance'
            WHEN coalesce(done.completed, 0) = 0 THEN 'no_completion'
            ELSE 'completed' END AS stage,
       coalesce(po.reasons, []) AS reasons,
       coalesce(done.order_value, 0.0) AS order_value,
       coalesce(done.stores, []) AS stores,
       CASE WHEN s.shift_seconds = 0 THEN NULL
            ELSE (s.pay_cents / 100.0) / (s.shift_seconds / 3600.0) END AS hourly_pay
FROM shifts s LEFT JOIN po USING (shift_id) LEFT JOIN done USING (shift_id)
