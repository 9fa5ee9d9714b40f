${agent_report} ORDER BY total_orders DESC, user_id NULLS FIRST
