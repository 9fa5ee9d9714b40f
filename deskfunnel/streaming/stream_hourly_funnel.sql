WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(unnest([0, 15, 30, 45]))
                  AS window_start
    FROM stored_logs WHERE created_at IS NOT NULL
)
SELECT window_start, transitions, total_orders, approved, rejected, trash, shipped, bought,
       ${revenue}
FROM (SELECT window_start, ${tallies} FROM windowed GROUP BY window_start)
