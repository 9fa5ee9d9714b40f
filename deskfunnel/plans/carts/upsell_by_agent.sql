WITH latest AS (
    SELECT try_cast(performer.id AS BIGINT) AS user_id,
           list_contains(old_categories, '8') AS had, list_contains(new_categories, '8') AS has,
           new_order.cart.total - old_order.cart.total AS rise
    FROM (${judged_feed})
    WHERE is_order_update AND fault IS NULL AND performer_type = 'User'
    ${last_arrival}
)
SELECT user_id, count(*) AS edits, count(*) FILTER (has AND NOT had) AS addon_added,
       count(*) FILTER (had AND NOT has) AS addon_removed,
       count(*) FILTER (had AND has) AS addon_kept,
       sum(greatest(rise, 0)) / 100 AS value_added, sum(greatest(-rise, 0)) / 100 AS value_removed
FROM latest
GROUP BY user_id
