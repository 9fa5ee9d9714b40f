SELECT id, created_at, created_at::DATE = '2024-09-12' AS in_window FROM stored_logs
