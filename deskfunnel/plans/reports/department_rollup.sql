WITH logs AS (
    SELECT stored_logs.*, role_name
    FROM stored_logs LEFT JOIN stored_users ON stored_users.id = user_id::VARCHAR
),
levels AS (
    SELECT 'agent' AS row_level, role_name, user_id, ${tallies} FROM logs GROUP BY 2, 3
    UNION ALL
    SELECT 'department', role_name, NULL, ${tallies} FROM logs GROUP BY 2
    UNION ALL
    SELECT 'company', NULL, NULL, ${tallies} FROM logs HAVING count(*) > 0
)
SELECT row_level, role_name, user_id, total_orders, approved, ${rounded_approval_pct},
       ${rounded_avg_check}, ${revenue}, ${rounded_buyout_pct}, talk_seconds // 60 AS talk_minutes
FROM (SELECT * REPLACE (coalesce(approved_total, 0) AS approved_total) FROM levels)
