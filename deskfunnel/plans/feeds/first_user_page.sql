WITH latest AS (SELECT * FROM (${exported_users}) WHERE is_sound ${last_arrival})
SELECT id, first_name, last_name, role_name,
       (row_number() OVER (ORDER BY ${directory_order}))::INT AS place_no
FROM latest
WHERE NOT banned
QUALIFY place_no <= 100
