SELECT id, if(${is_approval}, cart_total, 0) AS approved_total FROM stored_logs
