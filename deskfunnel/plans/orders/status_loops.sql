WITH marked AS (
    SELECT *, old_status_id = lag(new_status_id) OVER in_turn
              AND new_status_id = lag(old_status_id) OVER in_turn
              AND old_status_id <> new_status_id AS undoes
    FROM (${order_history})
    WINDOW in_turn AS (PARTITION BY order_id ORDER BY step)
)
SELECT first(id ORDER BY step) AS first_id, order_id,
       first(old_status_id ORDER BY step) AS from_status_id,
       first(new_status_id ORDER BY step) AS to_status_id,
       min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS moves,
       count(DISTINCT user_id) AS agents, count(*) FILTER (${is_acceptance}) AS total_orders,
       count(*) FILTER (${is_approval}) AS approved
FROM (
    SELECT *, count(*) FILTER (undoes IS NOT TRUE) OVER (PARTITION BY order_id ORDER BY step) AS run
    FROM marked
)
GROUP BY order_id, run
HAVING count(*) >= 3
