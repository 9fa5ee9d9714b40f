(old_status_id IN (10, 27, 30, 18) AND new_status_id NOT IN (10, 27, 30, 18))
