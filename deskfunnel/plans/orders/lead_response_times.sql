WITH creations AS (
    SELECT * FROM (${judged_feed})
    WHERE entity_type = 'Order' AND action_type = 'CREATE'
      AND id IS NOT NULL AND made_at IS NOT NULL
    ${last_arrival}
),
leads AS (
    SELECT try_cast(new_order.id AS BIGINT) AS order_id, min(made_at) AS opened_at
    FROM creations WHERE regexp_full_match(new_order.id, '[0-9]{1,18}')
    GROUP BY 1
),
responses AS (
    SELECT order_id, min(created_at) FILTER (performer_type = 'User') AS answered_at,
           bool_or(${is_approval}) AS won
    FROM (SELECT * FROM (${feed_moves}) ${last_arrival})
    GROUP BY 1
)
SELECT *, (20000 * approved + leads) // (2 * leads) / 100 AS approval_pct
FROM (
    SELECT opened_at::DATE AS lead_date,
           CASE WHEN answered_at IS NULL THEN 'untouched'
                WHEN answered_at < opened_at THEN 'out_of_order'
                WHEN answered_at <= opened_at + INTERVAL 5 MINUTE THEN 'within_5_minutes'
                WHEN answered_at <= opened_at + INTERVAL 30 MINUTE THEN 'within_30_minutes'
                WHEN answered_at <= opened_at + INTERVAL 2 HOUR THEN 'within_2_hours'
                WHEN answered_at <= opened_at + INTERVAL 8 HOUR THEN 'within_8_hours'
                WHEN answered_at <= opened_at + INTERVAL 24 HOUR THEN 'within_24_hours'
                ELSE 'later' END AS response,
           count(*) AS leads, count(*) FILTER (won) AS approved
    FROM leads LEFT JOIN responses USING (order_id)
    GROUP BY ALL
)
