WITH history AS (${order_history})
SELECT this.id, order_id, this.created_at, prior.id AS previous_id, prior.created_at AS previous_at,
       prior.new_status_id AS expected_status_id, this.old_status_id AS found_status_id
FROM history this JOIN history prior USING (order_id)
WHERE prior.step = this.step - 1 AND prior.new_status_id IS DISTINCT FROM this.old_status_id
