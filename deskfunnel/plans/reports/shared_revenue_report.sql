WITH history AS (${order_history}),
sales AS (
    SELECT order_id, step AS sale_step, user_id AS seller, coalesce(cart_total, 0) / 100 AS revenue
    FROM history WHERE ${is_approval}
    QUALIFY step = max(step) OVER (PARTITION BY order_id)
),
talks AS (
    SELECT order_id, user_id,
           sum(duration) / sum(sum(duration)) OVER (PARTITION BY order_id) AS share
    FROM history JOIN sales USING (order_id)
    WHERE step <= sale_step AND duration > 0
    GROUP BY order_id, user_id
),
credits AS (
    SELECT seller AS user_id, 1 AS sales, revenue AS sales_revenue, 0 AS assists,
           if(order_id IN (SELECT order_id FROM talks), 0, revenue) AS shared_revenue
    FROM sales
    UNION ALL
    SELECT user_id, 0, 0, (user_id IS DISTINCT FROM seller)::INT, share * revenue
    FROM talks JOIN sales USING (order_id)
)
SELECT role_name, user_id, first_name, last_name, sum(sales)::BIGINT AS sales,
       sum(sales_revenue) AS sales_revenue, sum(assists)::BIGINT AS assists,
       sum(shared_revenue) AS shared_revenue
FROM credits LEFT JOIN stored_users ON user_id::VARCHAR = stored_users.id
GROUP BY ALL
