-- The leads that the approval model scores, with their true outcome.
WITH history AS (${order_history}),
leads AS (
    SELECT order_id, min(step) AS lead_step, min(created_at) AS lead_at
    FROM history WHERE new_status_id = 4 GROUP BY order_id
)
SELECT order_id, lead_at, count(*) FILTER (step > lead_step AND ${is_approval}) > 0 AS was_approved
FROM leads JOIN history USING (order_id)
WHERE lead_at >= '2024-09-02'
GROUP BY order_id, lead_at
