SELECT user_id::VARCHAR AS user_key, 'unknown_user' AS gap_kind, NULL::VARCHAR AS role_name,
       count(*) AS transitions, max(created_at) AS last_at
FROM stored_logs ANTI JOIN stored_users ON stored_users.id = user_id::VARCHAR
WHERE user_id IS NOT NULL
GROUP BY user_id
UNION ALL
SELECT stored_users.id, 'idle_user', role_name, 0, NULL
FROM stored_users ANTI JOIN stored_logs ON stored_users.id = user_id::VARCHAR
