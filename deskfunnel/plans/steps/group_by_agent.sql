SELECT user_id, ${tallies} FROM stored_logs GROUP BY user_id
