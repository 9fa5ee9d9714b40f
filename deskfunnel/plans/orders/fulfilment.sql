-- Per order of `approvals`: the first shipment after it, and the first purchase after that.
shipments AS (
    SELECT order_id, min(history.step) AS step
    FROM history JOIN approvals USING (order_id)
    WHERE new_status_id = 11 AND history.step > approvals.step GROUP BY order_id
),
purchases AS (
    SELECT order_id, first(cart_total ORDER BY history.step) AS paid
    FROM history JOIN shipments USING (order_id)
    WHERE new_status_id = 6 AND history.step > shipments.step GROUP BY order_id
)
