SELECT *, row_number() OVER (ORDER BY ${directory_order}) AS place
FROM stored_users
QUALIFY place <= 100
