WITH batch AS (${latest_feed_moves}),
differences AS (
    SELECT id, string_agg(name, ',' ORDER BY name) AS changed_columns
    FROM (
        SELECT id, to_json(batch) AS fed, to_json(stored_logs) AS held,
               unnest(json_keys(to_json(batch))) AS name
        FROM batch JOIN stored_logs USING (id)
    )
    WHERE name <> 'user_id' AND (fed ->> name) IS DISTINCT FROM (held ->> name)
    GROUP BY id
)
SELECT id, created_at,
       CASE WHEN id NOT IN (SELECT id FROM stored_logs) THEN 'insert'
            WHEN changed_columns IS NOT NULL THEN 'update'
            ELSE 'same' END AS outcome,
       changed_columns
FROM batch LEFT JOIN differences USING (id)
