-- The agent report over `logs` and `users`.
SELECT role_name, user_id, first_name, last_name, ${agent_kpis}
FROM (SELECT user_id, ${tallies} FROM logs GROUP BY user_id)
LEFT JOIN users ON users.id = user_id::VARCHAR
