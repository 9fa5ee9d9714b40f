SELECT log_date, user_id, ${agent_kpis}
FROM (SELECT created_at::DATE AS log_date, user_id, ${tallies} FROM stored_logs GROUP BY 1, 2)
