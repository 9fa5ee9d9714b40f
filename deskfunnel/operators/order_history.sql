-- The dated rows of each order, numbered in log order.
SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at, id) AS step
FROM stored_logs
WHERE order_id IS NOT NULL AND created_at IS NOT NULL
