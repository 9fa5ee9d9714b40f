WITH weekly AS (
    SELECT date_trunc('week', created_at)::DATE AS week_start, user_id, ${tallies}
    FROM stored_logs WHERE ${is_approval} AND created_at IS NOT NULL GROUP BY 1, 2
)
SELECT week_start, role_name,
       (row_number() OVER (PARTITION BY week_start, role_name
                           ORDER BY coalesce(approved_total, 0) DESC, user_id))::INT AS place_no,
       user_id, first_name, last_name, approved, ${revenue}
FROM weekly JOIN stored_users ON id = user_id::VARCHAR
QUALIFY place_no <= 3
