SELECT *, row_number() OVER (ORDER BY created_at NULLS FIRST, id) AS place
FROM stored_logs
QUALIFY place <= 100
