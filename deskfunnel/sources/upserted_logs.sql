-- The stored log after an upsert of `batch`.
SELECT * FROM stored_logs WHERE id NOT IN (SELECT id FROM batch)
UNION ALL
SELECT * FROM batch
