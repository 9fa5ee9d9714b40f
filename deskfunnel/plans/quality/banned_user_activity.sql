WITH latest AS (
    SELECT * FROM (${judged_feed})
    WHERE is_order_update AND performer_type = 'User' AND id IS NOT NULL AND made_at IS NOT NULL
    ${last_arrival}
)
SELECT latest.id, made_at AS created_at, latest.performer.id AS performer_id,
       latest.old_order.id AS order_id, fetched_at AS known_banned_at
FROM latest JOIN user_records r ON r.id = latest.performer.id AND fetched_at <= made_at
WHERE banned IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY latest.id ORDER BY fetched_at DESC, record_id DESC) = 1
    AND banned
