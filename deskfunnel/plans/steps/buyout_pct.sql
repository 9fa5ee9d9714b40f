SELECT user_id, bought, shipped, ${rounded_buyout_pct} FROM (${group_by_agent})
