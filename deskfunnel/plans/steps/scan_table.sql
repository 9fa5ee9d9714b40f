SELECT * FROM stored_logs
