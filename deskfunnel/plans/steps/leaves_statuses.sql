SELECT id, ${is_acceptance} AS is_acceptance FROM stored_logs
