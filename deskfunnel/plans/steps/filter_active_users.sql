${flatten_users} WHERE NOT banned
