WITH pairs AS (
    SELECT old_resp_user_id AS from_user, new_resp_user_id AS to_user, count(*) AS handovers,
           count(DISTINCT order_id) AS distinct_orders
    FROM stored_logs WHERE old_resp_user_id <> new_resp_user_id GROUP BY 1, 2
)
SELECT pairs.from_user, pairs.to_user, giver.role_name AS from_role, taker.role_name AS to_role,
       pairs.handovers, pairs.distinct_orders, coalesce(back.handovers, 0) AS handovers_back
FROM pairs
LEFT JOIN pairs back ON back.from_user = pairs.to_user AND back.to_user = pairs.from_user
LEFT JOIN stored_users giver ON giver.id = pairs.from_user
LEFT JOIN stored_users taker ON taker.id = pairs.to_user
