SELECT user_id,
       if(total_orders = 0, 0, (200 * approved + total_orders) // (2 * total_orders)) / 100
           AS approval_rate
FROM (${group_by_agent})
