SELECT user_id, rejected FROM (${group_by_agent})
