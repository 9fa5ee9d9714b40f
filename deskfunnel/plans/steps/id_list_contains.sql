SELECT id, contains(old_category_id, ',8,') IS TRUE AS in_old_cart,
       contains(new_category_id, ',8,') IS TRUE AS in_new_cart
FROM stored_logs
