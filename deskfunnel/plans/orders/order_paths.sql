WITH routes AS (
    SELECT coalesce(first(old_status_id ORDER BY step)::VARCHAR, '?') || '>'
               || string_agg(coalesce(new_status_id::VARCHAR, '?'), '>' ORDER BY step)
               AS status_path,
           count(*) AS moves,
           date_diff('microsecond', min(created_at), max(created_at)) / 1e6 AS length
    FROM (${order_history}) GROUP BY order_id
)
SELECT status_path, moves, count(*) AS order_count,
       count(*) / sum(count(*)) OVER () AS order_share, avg(length) AS mean_seconds
FROM routes
GROUP BY status_path, moves
