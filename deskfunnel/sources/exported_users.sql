-- Every row of the directory exports, copies included, in the shape of page records.
SELECT fetched_at AS arrived_at, record_id AS source_id, 0 AS entry_no, banned,
       id, full_name.firstName AS first_name, full_name.lastName AS last_name,
       user_role.name AS role_name,
       id IS NOT NULL AND full_name IS NOT NULL AND user_role IS NOT NULL AS is_sound
FROM user_records
