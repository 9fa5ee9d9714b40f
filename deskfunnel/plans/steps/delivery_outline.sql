SELECT source_id, id, created_at, entity_type, performer_type, action_type,
       old_order.status.id AS old_status_id, new_order.status.id AS new_status_id
FROM (${judged_feed})
