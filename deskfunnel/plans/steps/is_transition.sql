SELECT id, ${is_approval} AS is_approval FROM stored_logs
