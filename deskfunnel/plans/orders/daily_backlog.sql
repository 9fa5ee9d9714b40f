WITH history AS (${order_history}),
calendar AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS log_date
    FROM (SELECT min(created_at)::DATE AS first_day, max(created_at)::DATE AS last_day FROM history)
),
standing AS (
    SELECT * FROM calendar JOIN history ON created_at::DATE <= log_date
    QUALIFY step = max(step) OVER (PARTITION BY log_date, order_id)
)
SELECT log_date, new_status_id AS status_id, count(*) AS order_count,
       coalesce(sum(cart_total), 0) / 100 AS cart_value,
       count(*) FILTER (log_date - created_at::DATE >= 3) AS stale_orders
FROM standing
GROUP BY log_date, new_status_id
