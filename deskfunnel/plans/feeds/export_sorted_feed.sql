WITH latest AS (
    SELECT * FROM (${judged_feed})
    WHERE is_order_update AND id IS NOT NULL AND made_at IS NOT NULL
    ${last_arrival}
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY performer_type ORDER BY made_at, id) - 1 AS ahead,
           count(*) OVER (PARTITION BY performer_type) AS items_count
    FROM latest
)
SELECT id, performer_type, made_at AS created_at, ahead // 100 + 1 AS page_number,
       (ahead % 100 + 1)::INT AS entry_no, items_count, (items_count + 99) // 100 AS pages_count
FROM placed
