SELECT * FROM stored_logs ORDER BY created_at NULLS FIRST, id
