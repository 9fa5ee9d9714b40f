WITH items AS (
    SELECT id, order_id, false AS is_new, unnest(string_split(old_category_id, ',')) AS category_id
    FROM stored_logs
    UNION ALL
    SELECT id, order_id, true, unnest(string_split(new_category_id, ',')) FROM stored_logs
)
SELECT id, category_id, order_id, (count(*) FILTER (NOT is_new))::INT AS old_items,
       (count(*) FILTER (is_new))::INT AS new_items
FROM items
WHERE category_id <> ''
GROUP BY id, category_id, order_id
