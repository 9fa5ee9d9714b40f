SELECT id, duration // 60 AS "minutes" FROM stored_logs
