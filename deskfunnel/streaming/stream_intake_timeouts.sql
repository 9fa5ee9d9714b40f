WITH waits AS (
    SELECT *, lead(created_at) OVER (PARTITION BY order_id ORDER BY step) AS ended_at,
           max(created_at) OVER () AS clock
    FROM (${order_history})
)
SELECT id, order_id, user_id, new_status_id AS status_id, created_at AS waiting_since, ended_at
FROM waits
WHERE new_status_id IN (10, 27, 30, 18)
  AND coalesce(ended_at, clock) > created_at + INTERVAL 24 HOUR
