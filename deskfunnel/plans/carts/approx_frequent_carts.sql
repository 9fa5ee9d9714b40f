WITH carts AS (
    SELECT list_sort(list_distinct(${new_categories})) AS cart FROM stored_logs WHERE ${is_approval}
)
SELECT array_to_string(cart, ',') AS cart_mix, count(*) AS approvals,
       (sum(count(*)) OVER ())::BIGINT AS all_approvals
FROM carts
WHERE len(cart) > 0
GROUP BY cart
QUALIFY 100 * approvals >= all_approvals
