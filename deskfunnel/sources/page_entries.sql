-- The audit entries of all good pages.
SELECT fetched_at AS arrived_at, page_id AS source_id, entry_no::INT AS entry_no,
       entity_type, performer_type,
       entry ->> 'id' AS id,
       entry ->> 'createdAt' AS created_at,
       from_json(json_extract(entry, 'performer'), '{"id": "VARCHAR"}') AS performer,
       entry ->> 'action' AS action_type,
       from_json(json_extract(entry, 'old'), ${order_shape}) AS old_order,
       from_json(json_extract(entry, 'new'), ${order_shape}) AS new_order,
       (entry ->> 'duration')::BIGINT AS duration
FROM (
    SELECT * EXCLUDE (body, log), unnest(log) AS entry, generate_subscripts(log, 1) AS entry_no
    FROM (${parsed_log_pages})
)
