WITH deliveries AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, delivery_id) AS place,
           count(*) OVER (PARTITION BY id) AS total
    FROM (SELECT DISTINCT * FROM order_changes)
),
contents AS (
    SELECT id, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (delivery_id, received_at) FROM order_changes) GROUP BY id
)
SELECT id, z.total AS deliveries, versions,
       a.received_at AS first_received_at, z.received_at AS last_received_at,
       a.created_at IS DISTINCT FROM z.created_at AS time_revised,
       a.new_order.status.id IS DISTINCT FROM z.new_order.status.id AS status_revised,
       a.new_order.cart.total IS DISTINCT FROM z.new_order.cart.total AS total_revised,
       a.duration IS DISTINCT FROM z.duration AS duration_revised
FROM deliveries a JOIN deliveries z USING (id) JOIN contents USING (id)
WHERE a.place = 1 AND z.place = z.total AND z.total > 1
