SELECT coalesce(new_order.id, old_order.id) AS order_id, id AS entry_id, made_at AS changed_at,
       new_order.status.id AS status_id, new_order.cart.total AS cart_total,
       len(new_order.cart.items)::INT AS item_count, new_resp_user_id AS resp_user_id
FROM (${judged_feed})
WHERE entity_type = 'Order' AND action_type IN ('CREATE', 'UPDATE', 'DELETE')
  AND id IS NOT NULL AND made_at IS NOT NULL AND order_id IS NOT NULL
QUALIFY action_type <> 'DELETE' AND row_number() OVER (
    PARTITION BY order_id ORDER BY made_at DESC, id DESC, arrived_at DESC, source_id DESC) = 1
