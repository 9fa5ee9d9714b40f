WITH sides AS (
    SELECT old_status_id AS status_id, old_status_name AS status_name, created_at FROM stored_logs
    UNION ALL
    SELECT new_status_id, new_status_name, created_at FROM stored_logs
)
SELECT status_id, status_name, count(*) AS mentions,
       min(created_at) AS first_seen, max(created_at) AS last_seen,
       row_number() OVER (PARTITION BY status_id
           ORDER BY max(created_at) DESC NULLS LAST, status_name NULLS LAST) = 1 AS is_current
FROM sides
WHERE status_id IS NOT NULL
GROUP BY status_id, status_name
