SELECT user_id, if(total_orders = 0, 0, approved / total_orders) AS approval_rate
FROM (${group_by_agent})
