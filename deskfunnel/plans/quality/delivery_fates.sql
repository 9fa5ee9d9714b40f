SELECT performer_type,
       CASE WHEN is_order_update IS NOT TRUE THEN 'no_order_update'
            WHEN (performer_type IN ('User', 'OrderTriggerInterface')) IS NOT TRUE
            THEN 'other_performer'
            WHEN NOT changes_status AND old_order.status IS NOT NULL
             AND new_order.status IS NOT NULL
            THEN 'status_unchanged'
            WHEN made_at NOT BETWEEN '2024-09-12' AND '2024-09-13' THEN 'outside_window'
            ELSE coalesce(fault, 'loaded') END AS fate,
       count(DISTINCT source_id) AS deliveries, count(DISTINCT id) AS entries
FROM (${judged_feed})
GROUP BY ALL
