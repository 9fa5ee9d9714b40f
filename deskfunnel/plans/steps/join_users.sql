SELECT * EXCLUDE (id) FROM (${group_by_agent}) LEFT JOIN stored_users ON id = user_id::VARCHAR
