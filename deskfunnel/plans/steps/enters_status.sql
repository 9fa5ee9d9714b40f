SELECT id, new_status_id = 13 AS is_rejected, new_status_id = 32 AS is_trash,
       new_status_id = 11 AS is_shipped, new_status_id = 6 AS is_bought
FROM stored_logs
