-- The stored users after an upsert of `records`.
SELECT * FROM stored_users WHERE id NOT IN (SELECT id FROM records)
UNION ALL
SELECT id, first_name, last_name, role_name FROM records
