SELECT * REPLACE (${credited_user} AS user_id) FROM stored_logs
