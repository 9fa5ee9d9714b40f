SELECT * REPLACE (if(created_at::DATE = '2024-09-12', ${credited_user}, user_id) AS user_id)
FROM stored_logs
