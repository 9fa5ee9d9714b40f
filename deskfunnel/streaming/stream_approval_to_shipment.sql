WITH history AS (${order_history})
SELECT a.id AS approval_id, s.id AS shipment_id, a.order_id, a.user_id,
       a.created_at AS approved_at, s.created_at AS shipped_at,
       date_diff('microsecond', a.created_at, s.created_at) / 1e6 AS wait_seconds
FROM (SELECT * FROM history WHERE ${is_approval}) a
LEFT JOIN (SELECT * FROM history WHERE new_status_id = 11) s
       ON s.order_id = a.order_id
      AND s.created_at BETWEEN a.created_at AND a.created_at + INTERVAL 24 HOUR
