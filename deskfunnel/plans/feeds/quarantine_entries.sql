SELECT DISTINCT source_id AS delivery_id, arrived_at AS received_at, id, created_at,
       performer_type, fault AS reason
FROM (${judged_feed})
WHERE is_order_update AND fault IS NOT NULL
  AND (changes_status OR old_order.status IS NULL OR new_order.status IS NULL)
