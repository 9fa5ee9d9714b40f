SELECT user_id, approved_total, approved, ${rounded_avg_check} FROM (${group_by_agent})
