-- The rows of `entries` with their valid time, responsible users, categories and first fault.
SELECT *,
       entity_type = 'Order' AND action_type = 'UPDATE' AS is_order_update,
       old_order.status.id IS DISTINCT FROM new_order.status.id AS changes_status,
       CASE WHEN id IS NULL THEN 'no_id'
            WHEN made_at IS NULL THEN 'bad_time'
            WHEN performer IS NULL
              OR old_order.status IS NULL OR new_order.status IS NULL
              OR old_order.data.userFields IS NULL OR new_order.data.userFields IS NULL
              OR old_categories IS NULL OR list_count(old_categories) < len(old_categories)
              OR new_categories IS NULL OR list_count(new_categories) < len(new_categories)
            THEN 'missing_field'
            WHEN list_bool_or([
                NOT regexp_full_match(n, '[0-9]{1,18}')
                FOR n IN [performer.id, old_order.id, old_order.status.id, new_order.status.id,
                          new_resp_user_id]])
            THEN 'bad_number' END AS fault
FROM (
    SELECT *,
           CASE WHEN created_at >= '0001' AND length(created_at) = 19
                 AND strftime(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                     = created_at
                THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END AS made_at,
           [f.value.id FOR f IN new_order.data.userFields IF f.value IS NOT NULL][1]
               AS new_resp_user_id,
           [f.value.id FOR f IN old_order.data.userFields IF f.value IS NOT NULL][1]
               AS old_resp_user_id,
           [i.sku.item.category.id FOR i IN new_order.cart.items] AS new_categories,
           [i.sku.item.category.id FOR i IN old_order.cart.items] AS old_categories
    FROM entries
)
