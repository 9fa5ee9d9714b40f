WITH carts AS (SELECT *, list_distinct(${new_categories}) AS cart FROM stored_logs),
categories AS (
    SELECT category_id, ${tallies},
           count(*) FILTER (${is_approval} AND list_contains(cart, '8')) AS approved_with_addon
    FROM (SELECT *, unnest(cart) AS category_id FROM carts) GROUP BY category_id
)
SELECT category_id, total_orders, approved, ${rounded_approval_pct}, rejected, approved_with_addon,
       ${revenue}, ${rounded_buyout_pct}
FROM categories
