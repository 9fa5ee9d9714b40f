SELECT old_status_id, new_status_id, count(*) AS moves,
       count(DISTINCT order_id) AS distinct_orders,
       count(*) / sum(count(*)) OVER (PARTITION BY old_status_id) AS move_share,
       avg(duration) AS mean_duration
FROM stored_logs
GROUP BY old_status_id, new_status_id
