SELECT id, first_name, last_name, role_name, banned, source_id AS page_id, entry_no
FROM (${page_users})
