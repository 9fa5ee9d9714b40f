WITH entries AS (${page_entries})
SELECT source_id AS page_id, entry_no, entity_type, performer_type, id, created_at,
       performer.id AS performer_id, action_type, old_order.id AS order_id,
       old_order.status.id AS old_status_id, new_order.status.id AS new_status_id,
       new_order.status.name AS new_status_name, new_resp_user_id,
       new_order.cart.total AS cart_total, len(new_order.cart.items)::INT AS item_count, duration
FROM (${judged_entries})
