SELECT user_id, trash FROM (${group_by_agent})
