-- Each sound status change among `entries` as a log row, with its arrival and kind of performer.
SELECT id, made_at AS created_at, try_cast(performer.id AS BIGINT) AS user_id,
       new_resp_user_id, old_resp_user_id, try_cast(old_order.id AS BIGINT) AS order_id,
       try_cast(old_order.status.id AS BIGINT) AS old_status_id,
       old_order.status.name AS old_status_name,
       try_cast(new_order.status.id AS BIGINT) AS new_status_id,
       new_order.status.name AS new_status_name,
       new_order.cart.total AS cart_total, duration,
       concat(',', array_to_string(new_categories, ','), ',') AS new_category_id,
       concat(',', array_to_string(old_categories, ','), ',') AS old_category_id,
       arrived_at, source_id, entry_no, performer_type
FROM (${judged_entries})
WHERE is_order_update AND changes_status AND fault IS NULL
