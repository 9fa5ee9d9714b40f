SELECT user_id, approved FROM (${group_by_agent})
