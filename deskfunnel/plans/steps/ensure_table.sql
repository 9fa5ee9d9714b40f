SELECT * FROM stored_users
