WITH history AS (${order_history}),
reopened AS (
    SELECT order_id, count(*) AS reopenings, min(step) AS first_step,
           min(created_at) AS reopened_at, first(user_id ORDER BY step) AS reopened_by,
           first(old_status_id ORDER BY step) AS from_status_id
    FROM history
    WHERE old_status_id IN (13, 32) AND new_status_id NOT IN (13, 32)
    GROUP BY order_id
)
SELECT order_id, reopenings, reopened_at, reopened_by, from_status_id,
       count(*) FILTER (step > first_step AND ${is_approval}) > 0 AS approved_after,
       count(*) FILTER (step > first_step AND new_status_id = 6) > 0 AS bought_after,
       coalesce(sum(duration) FILTER (step >= first_step), 0)::BIGINT AS talk_seconds_after
FROM reopened JOIN history USING (order_id)
GROUP BY ALL
