SELECT user_id, approved_revenue FROM (${agent_report})
