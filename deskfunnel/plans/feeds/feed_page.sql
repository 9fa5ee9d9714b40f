WITH latest AS (
    SELECT * FROM (${judged_feed})
    WHERE is_order_update AND performer_type = 'User' AND id IS NOT NULL
      AND made_at BETWEEN '2024-09-12' AND '2024-09-13'
    ${last_arrival}
)
SELECT id, row_number() OVER (ORDER BY made_at, id) AS feed_no, made_at AS created_at,
       performer.id AS performer_id, old_order.id AS order_id,
       old_order.status.id AS old_status_id, new_order.status.id AS new_status_id
FROM latest
QUALIFY feed_no BETWEEN 101 AND 200
