SELECT id, created_at, performer.id AS user_id, new_resp_user_id, old_resp_user_id,
       old_order.id AS order_id,
       old_order.status.id AS old_status_id, old_order.status.name AS old_status_name,
       new_order.status.id AS new_status_id, new_order.status.name AS new_status_name,
       new_order.cart.total AS cart_total, duration,
       if(new_categories IS NULL, NULL, concat(',', array_to_string(new_categories, ','), ','))
           AS new_category_id,
       if(old_categories IS NULL, NULL, concat(',', array_to_string(old_categories, ','), ','))
           AS old_category_id,
       source_id, fault
FROM (${judged_feed})
