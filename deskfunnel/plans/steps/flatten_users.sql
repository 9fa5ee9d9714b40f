SELECT id, first_name, last_name, role_name, source_id FROM (${exported_users})
