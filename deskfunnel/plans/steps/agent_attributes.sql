SELECT user_id, role_name, first_name, last_name FROM (${agent_report})
