WITH placed AS (
    SELECT stored_logs.*, role_name
    FROM stored_logs
    LEFT JOIN (SELECT * FROM (${exported_users}) WHERE is_sound) r
           ON r.id = user_id::VARCHAR AND arrived_at <= created_at
    QUALIFY row_number() OVER (
        PARTITION BY stored_logs.id ORDER BY arrived_at DESC, source_id DESC) = 1
)
SELECT role_name, transitions, agents, total_orders, approved, ${revenue}
FROM (SELECT role_name, count(DISTINCT user_id) AS agents, ${tallies} FROM placed GROUP BY 1)
