-- The shipments that the buyout model scores, with their true outcome where it is known.
WITH history AS (${order_history}),
shipments AS (
    SELECT order_id, min(step) AS shipping_step, min(created_at) AS shipped_at
    FROM history WHERE new_status_id = 11 GROUP BY order_id
)
SELECT order_id, shipped_at,
       arg_min(new_status_id = 6, step) FILTER (step > shipping_step AND new_status_id IN (6, 7))
           AS was_bought
FROM shipments JOIN history USING (order_id)
WHERE shipped_at >= '2024-09-02'
GROUP BY order_id, shipped_at
