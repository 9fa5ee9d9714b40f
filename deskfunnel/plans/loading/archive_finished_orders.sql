WITH finished AS (
    SELECT order_id, max(created_at)::DATE AS finished_on
    FROM stored_logs
    GROUP BY order_id
    HAVING count(*) = count(*) FILTER (created_at < '2024-09-01')
       AND last(new_status_id ORDER BY created_at, id) IN (6, 7, 13, 32)
)
SELECT stored_logs.*, if(finished_on IS NULL, 'logs', 'archive') AS kept_in, finished_on
FROM stored_logs LEFT JOIN finished USING (order_id)
