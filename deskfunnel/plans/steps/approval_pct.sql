SELECT user_id, approved, total_orders, ${rounded_approval_pct} FROM (${group_by_agent})
