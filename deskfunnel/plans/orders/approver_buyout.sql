WITH history AS (${order_history}),
approvals AS (
    SELECT order_id, step, user_id, cart_total FROM history WHERE ${is_approval}
    QUALIFY step = max(step) OVER (PARTITION BY order_id)
),
${fulfilment},
approvers AS (
    SELECT user_id, count(*) AS approved, count(shipments.order_id) AS shipped,
           count(purchases.order_id) AS bought,
           sum(cart_total) FILTER (purchases.order_id IS NOT NULL) AS bought_total
    FROM approvals LEFT JOIN shipments USING (order_id) LEFT JOIN purchases USING (order_id)
    GROUP BY user_id
)
SELECT user_id, approved AS approved_orders, shipped AS shipped_orders, bought AS bought_orders,
       coalesce(bought_total, 0) / 100 AS bought_revenue, ${rounded_buyout_pct}
FROM approvers
