SELECT user_id, cross_sell_count FROM (${group_by_agent})
