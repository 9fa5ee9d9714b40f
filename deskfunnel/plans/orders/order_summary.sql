SELECT order_id, count(*) AS transitions, count(DISTINCT user_id) AS agents,
       min(created_at) AS first_at, max(created_at) AS last_at,
       last(new_status_id ORDER BY step) AS status_id,
       last(user_id ORDER BY step) AS user_id,
       last(cart_total ORDER BY step) AS cart_total,
       min(created_at) FILTER (${is_acceptance}) AS accepted_at,
       min(created_at) FILTER (${is_approval}) AS approved_at,
       min(created_at) FILTER (new_status_id = 11) AS shipped_at,
       min(created_at) FILTER (new_status_id = 6) AS bought_at,
       sum(duration)::BIGINT AS talk_seconds
FROM (${order_history})
GROUP BY order_id
