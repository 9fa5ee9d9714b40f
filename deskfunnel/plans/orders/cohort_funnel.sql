WITH history AS (${order_history}),
acceptances AS (
    SELECT order_id, min(step) AS step, min(created_at)::DATE AS cohort_date
    FROM history WHERE ${is_acceptance} GROUP BY order_id
),
approvals AS (
    SELECT order_id, min(history.step) AS step
    FROM history JOIN acceptances USING (order_id)
    WHERE ${is_approval} AND history.step > acceptances.step GROUP BY order_id
),
${fulfilment}
SELECT cohort_date, count(*) AS accepted, count(approvals.order_id) AS approved,
       count(shipments.order_id) AS shipped, count(purchases.order_id) AS bought,
       coalesce(sum(paid), 0) / 100 AS bought_revenue
FROM acceptances
LEFT JOIN approvals USING (order_id)
LEFT JOIN shipments USING (order_id)
LEFT JOIN purchases USING (order_id)
GROUP BY cohort_date
