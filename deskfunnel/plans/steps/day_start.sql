SELECT id, created_at, created_at::DATE::TIMESTAMP AS day_start FROM stored_logs
