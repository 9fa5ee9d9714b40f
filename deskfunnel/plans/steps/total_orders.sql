SELECT user_id, total_orders FROM (${group_by_agent})
