SELECT role_name, created_at
FROM stored_logs LEFT JOIN stored_users ON stored_users.id = user_id::VARCHAR
WHERE ${is_acceptance}
