(old_status_id = 4 AND new_status_id = 3)
