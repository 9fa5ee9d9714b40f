-- Every row of the audit feed, copies included, in the shape of page entries.
SELECT received_at AS arrived_at, delivery_id AS source_id, 0 AS entry_no,
       * EXCLUDE (received_at, delivery_id)
FROM order_changes
