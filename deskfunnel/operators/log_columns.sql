id, created_at, user_id, new_resp_user_id, old_resp_user_id, order_id, old_status_id,
old_status_name, new_status_id, new_status_name, cart_total, duration, new_category_id,
old_category_id
