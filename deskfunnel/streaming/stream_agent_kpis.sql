WITH credited AS (SELECT * REPLACE (${credited_user} AS user_id) FROM (${latest_feed_moves}))
SELECT user_id, role_name, transitions, total_orders, approved, rejected, trash, ${revenue}
FROM (SELECT user_id, ${tallies} FROM credited GROUP BY user_id)
LEFT JOIN stored_users ON id = user_id::VARCHAR
