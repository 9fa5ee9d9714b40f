WITH approvals AS (
    SELECT order_id, list_distinct(${new_categories}) AS cart
    FROM (${order_history}) WHERE ${is_approval}
    QUALIFY step = max(step) OVER (PARTITION BY order_id)
),
items AS (SELECT order_id, unnest(cart) AS item FROM approvals),
antecedents AS (
    SELECT *, count(*) OVER (PARTITION BY given) AS with_given
    FROM (SELECT order_id, [item] AS given FROM items
          UNION ALL
          SELECT order_id, [a.item, b.item] FROM items a JOIN items b USING (order_id)
          WHERE a.item < b.item)
),
consequents AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS with_item,
           (SELECT count(DISTINCT order_id) FROM items) AS total
    FROM items
)
SELECT array_to_string(given, ',') AS antecedent, item AS consequent, count(*) AS baskets,
       count(*) / total AS support, count(*) / with_given AS confidence,
       count(*) / with_given / (with_item / total) AS lift
FROM antecedents JOIN consequents USING (order_id)
WHERE NOT list_contains(given, item)
GROUP BY given, item, with_given, with_item, total
HAVING 200 * count(*) >= total AND 5 * count(*) >= with_given
